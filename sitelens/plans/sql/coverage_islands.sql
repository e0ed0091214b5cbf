-- areas of 4G sites at most 4 km apart per extract, by following all links
WITH RECURSIVE texts AS (
  SELECT DISTINCT extract_date, site_id, trim(x_lambert_93, ' ') AS x, trim(y_lambert_93, ' ') AS y
  FROM site_extracts WHERE regexp_full_match(site_4g, '\+?0*1(\.[0-9]*)?')
), sites AS (
  SELECT extract_date, site_id, CAST(replace(x, ',', '.') AS DOUBLE) AS x, CAST(replace(y, ',', '.') AS DOUBLE) AS y
  FROM texts WHERE regexp_full_match(x, '-?[0-9]+([.,][0-9]+)?') AND regexp_full_match(y, '-?[0-9]+([.,][0-9]+)?')
), links AS (
  SELECT a.extract_date, a.site_id AS a, b.site_id AS b
  FROM sites a JOIN sites b ON a.extract_date = b.extract_date
    AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 16000000
), reached AS (
  SELECT extract_date, a, b FROM links
  UNION
  SELECT r.extract_date, r.a, l.b FROM reached r JOIN links l ON l.extract_date = r.extract_date AND l.a = r.b
)
SELECT extract_date, a AS site_id, min(b) AS island, count(*) AS sites FROM reached GROUP BY extract_date, a
