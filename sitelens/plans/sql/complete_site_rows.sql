-- site rows with all three flags present
SELECT * FROM site_records WHERE site_2g IS NOT NULL AND site_3g IS NOT NULL AND site_4g IS NOT NULL
