-- accepted messages with the site counts of the latest extract not after them
WITH parts AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN string_split(decode(value), ';') END AS p
  FROM carrier_messages
),
split AS (
  SELECT *, CASE WHEN p IS NULL THEN NULL WHEN len(p) <= 5 THEN p
                 ELSE list_concat(p[1:4], [array_to_string(p[5:], ';')]) END AS fields
  FROM parts
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INTEGER) END AS code_op,
    fields[2] AS nom_op, fields[3] AS nom_dep, fields[4] AS nom_reg,
    CASE WHEN regexp_full_match(fields[5], '[+-]?[0-9]+') THEN TRY_CAST(fields[5] AS INTEGER) END AS insee_dep,
    coalesce(len(p) = 5
      AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND TRY_CAST(fields[1] AS INTEGER) IS NOT NULL
      AND regexp_full_match(fields[5], '[+-]?[0-9]+') AND TRY_CAST(fields[5] AS INTEGER) IS NOT NULL, false) AS well_formed
  FROM split
),
counts AS (
  SELECT extract_date, nom_op, nom_reg,
    CAST(sum(CASE WHEN regexp_full_match(site_2g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS INTEGER) AS nb_sites_2g,
    CAST(sum(CASE WHEN regexp_full_match(site_3g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS INTEGER) AS nb_sites_3g,
    CAST(sum(CASE WHEN regexp_full_match(site_4g, '\+?0*1(\.[0-9]*)?') THEN 1 END) AS INTEGER) AS nb_sites_4g
  FROM site_extracts
  WHERE site_2g IS NOT NULL AND site_3g IS NOT NULL AND site_4g IS NOT NULL
  GROUP BY extract_date, nom_op, nom_reg
),
dated AS (
  SELECT DISTINCT topic, "partition", "offset", code_op, nom_op, nom_reg,
    (SELECT max(extract_date) FROM site_extracts e WHERE e.extract_date <= CAST(p."timestamp" AS DATE)) AS extract_date
  FROM parsed p WHERE code_op IS NOT NULL
)
SELECT topic, "partition", "offset", code_op, nom_op, nom_reg, extract_date, nb_sites_2g, nb_sites_3g, nb_sites_4g
FROM dated LEFT JOIN counts USING (extract_date, nom_op, nom_reg)
