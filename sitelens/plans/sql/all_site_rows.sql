-- the extract as stored
SELECT * FROM site_records
