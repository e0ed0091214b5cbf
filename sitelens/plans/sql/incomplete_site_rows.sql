-- site rows with some flag missing
SELECT * FROM site_records WHERE site_2g IS NULL OR site_3g IS NULL OR site_4g IS NULL
