-- the points of interest as stored
SELECT * FROM poi_records
