-- 2G/3G/4G site counts per extract, carrier and region; the row key is the pair as JSON text
SELECT extract_date, to_json([nom_op, nom_reg]) AS key, nom_op AS operateur, nom_reg AS region,
  CAST(sum(CASE WHEN regexp_full_match(site_2g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS INTEGER) AS nb_sites_2g,
  CAST(sum(CASE WHEN regexp_full_match(site_3g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS INTEGER) AS nb_sites_3g,
  CAST(sum(CASE WHEN regexp_full_match(site_4g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS INTEGER) AS nb_sites_4g
FROM site_extracts
WHERE site_2g IS NOT NULL AND site_3g IS NOT NULL AND site_4g IS NOT NULL
GROUP BY extract_date, nom_op, nom_reg
