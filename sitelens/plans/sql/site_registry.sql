-- every site ever listed, each column from the latest extract where it is non-null
SELECT CAST(site_id AS VARCHAR) AS site_id, max(extract_date) AS last_listed,
  arg_max(nom_op, extract_date) FILTER (WHERE nom_op IS NOT NULL) AS nom_op,
  arg_max(nom_reg, extract_date) FILTER (WHERE nom_reg IS NOT NULL) AS nom_reg,
  arg_max(x_lambert_93, extract_date) FILTER (WHERE x_lambert_93 IS NOT NULL) AS x_lambert_93,
  arg_max(y_lambert_93, extract_date) FILTER (WHERE y_lambert_93 IS NOT NULL) AS y_lambert_93,
  arg_max(latitude, extract_date) FILTER (WHERE latitude IS NOT NULL) AS latitude,
  arg_max(longitude, extract_date) FILTER (WHERE longitude IS NOT NULL) AS longitude,
  arg_max(site_2g, extract_date) FILTER (WHERE site_2g IS NOT NULL) AS site_2g,
  arg_max(site_3g, extract_date) FILTER (WHERE site_3g IS NOT NULL) AS site_3g,
  arg_max(site_4g, extract_date) FILTER (WHERE site_4g IS NOT NULL) AS site_4g
FROM site_extracts
GROUP BY site_id
