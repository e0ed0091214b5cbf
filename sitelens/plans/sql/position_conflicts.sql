-- sites whose Lambert-93 coordinates are over 100 m from their latitude and longitude
WITH ellipsoid AS (
  SELECT 6378137.0 AS a, sqrt(2 / 298.257222101 - 1 / (298.257222101 * 298.257222101)) AS e
), parallels AS (
  SELECT a, e, radians(d) AS phi, name
  FROM ellipsoid, (VALUES (44.0, 'first'), (49.0, 'second'), (46.5, 'origin')) AS p(d, name)
), measured AS (
  SELECT name, a, e, cos(phi) / sqrt(1 - pow(e * sin(phi), 2)) AS m,
         tan(pi() / 4 - phi / 2) / pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2) AS t
  FROM parallels
), cone AS (
  SELECT f.a, f.e, (ln(f.m) - ln(s.m)) / (ln(f.t) - ln(s.t)) AS n, f.m, f.t, o.t AS t0
  FROM measured f, measured s, measured o WHERE f.name = 'first' AND s.name = 'second' AND o.name = 'origin'
), projection AS (
  SELECT e, n, a * m / (n * pow(t, n)) AS c, t0 FROM cone
), texts AS (
  SELECT DISTINCT site_id, extract_date, trim(x_lambert_93, ' ') AS x, trim(y_lambert_93, ' ') AS y,
         trim(latitude, ' ') AS lat, trim(longitude, ' ') AS lon
  FROM site_extracts
), numbers AS (
  SELECT site_id, extract_date,
         CASE WHEN regexp_full_match(x, '-?[0-9]+([.,][0-9]+)?') THEN CAST(replace(x, ',', '.') AS DOUBLE) END AS x,
         CASE WHEN regexp_full_match(y, '-?[0-9]+([.,][0-9]+)?') THEN CAST(replace(y, ',', '.') AS DOUBLE) END AS y,
         CASE WHEN regexp_full_match(lat, '-?[0-9]+([.,][0-9]+)?') THEN CAST(replace(lat, ',', '.') AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(lon, '-?[0-9]+([.,][0-9]+)?') THEN CAST(replace(lon, ',', '.') AS DOUBLE) END AS lon
  FROM texts
), projected AS (
  SELECT site_id, extract_date, x, y, n * radians(lon - 3) AS turn, c * pow(t0, n) AS r0,
         c * pow(tan(pi() / 4 - radians(lat) / 2) / pow((1 - e * sin(radians(lat))) / (1 + e * sin(radians(lat))), e / 2), n) AS r
  FROM numbers, projection
  WHERE x IS NOT NULL AND y IS NOT NULL AND abs(lat) <= 89 AND abs(lon) <= 177
), gaps AS (
  SELECT site_id, extract_date, sqrt(pow(700000 + r * sin(turn) - x, 2) + pow(6600000 + r0 - r * cos(turn) - y, 2)) AS gap_m
  FROM projected
)
SELECT DISTINCT site_id, extract_date, gap_m FROM gaps WHERE gap_m > 100
