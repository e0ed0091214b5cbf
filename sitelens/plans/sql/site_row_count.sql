-- rows of the extract
SELECT CAST(count(*) AS BIGINT) AS row_count FROM site_records
