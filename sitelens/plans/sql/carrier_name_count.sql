-- distinct carrier names, null counting as one
SELECT CAST(count(DISTINCT nom_op) + coalesce(max(CASE WHEN nom_op IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS distinct_count
FROM site_records
