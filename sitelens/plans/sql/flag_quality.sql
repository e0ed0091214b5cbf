-- per carrier: rows, rows with a missing flag, flags with text other than 0 or 1
SELECT nom_op AS operateur,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE site_2g IS NULL OR site_3g IS NULL OR site_4g IS NULL) AS BIGINT) AS incomplete_rows,
  CAST(count(*) FILTER (WHERE site_2g IS NOT NULL AND site_2g NOT IN ('0', '1')) AS BIGINT) AS nonstandard_2g,
  CAST(count(*) FILTER (WHERE site_3g IS NOT NULL AND site_3g NOT IN ('0', '1')) AS BIGINT) AS nonstandard_3g,
  CAST(count(*) FILTER (WHERE site_4g IS NOT NULL AND site_4g NOT IN ('0', '1')) AS BIGINT) AS nonstandard_4g
FROM site_records
GROUP BY nom_op
