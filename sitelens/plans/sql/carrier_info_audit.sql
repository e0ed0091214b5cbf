-- every accepted record delivery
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
)
SELECT code_op, nom_op, nom_dep, nom_reg, insee_dep FROM parsed WHERE code_op IS NOT NULL
