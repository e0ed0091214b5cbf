-- site counts as read back from CSV: text, outer spaces of names not kept
SELECT trim(nom_op) AS operateur, trim(nom_reg) AS region,
  CAST(CAST(sum(CASE WHEN regexp_full_match(site_2g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS BIGINT) AS VARCHAR) AS nb_sites_2g,
  CAST(CAST(sum(CASE WHEN regexp_full_match(site_3g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS BIGINT) AS VARCHAR) AS nb_sites_3g,
  CAST(CAST(sum(CASE WHEN regexp_full_match(site_4g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS BIGINT) AS VARCHAR) AS nb_sites_4g
FROM site_records
WHERE site_2g IS NOT NULL AND site_3g IS NOT NULL AND site_4g IS NOT NULL
GROUP BY nom_op, nom_reg
