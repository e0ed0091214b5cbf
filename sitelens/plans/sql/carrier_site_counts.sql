-- Orange's site counts per region, carrier matched without regard to case
SELECT nom_reg,
  CAST(sum(CASE WHEN regexp_full_match(site_2g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS BIGINT) AS nb_sites_2g,
  CAST(sum(CASE WHEN regexp_full_match(site_3g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS BIGINT) AS nb_sites_3g,
  CAST(sum(CASE WHEN regexp_full_match(site_4g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS BIGINT) AS nb_sites_4g
FROM site_records
WHERE lower(nom_op) = lower('orange') AND site_2g IS NOT NULL AND site_3g IS NOT NULL AND site_4g IS NOT NULL
GROUP BY nom_reg
