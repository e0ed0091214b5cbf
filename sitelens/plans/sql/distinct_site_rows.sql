-- distinct extract rows
SELECT DISTINCT * FROM site_records
