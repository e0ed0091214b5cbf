-- distinct point-of-interest names, null counting as one
SELECT CAST(count(DISTINCT Nom_du_POI) + coalesce(max(CASE WHEN Nom_du_POI IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS distinct_names
FROM poi_records
