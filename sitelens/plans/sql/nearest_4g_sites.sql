-- the nearest 4G site within 2 km of each point of interest, by comparing all pairs
WITH sites AS (
  SELECT DISTINCT id_site, CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
  FROM site_records
  WHERE regexp_full_match(site_4g, '\+?0*1(\.[0-9]*)?')
    AND abs(CASE WHEN regexp_full_match(latitude, '-?[0-9]+(\.[0-9]+)?') THEN CAST(latitude AS DOUBLE) END) <= 90
    AND abs(CASE WHEN regexp_full_match(longitude, '-?[0-9]+(\.[0-9]+)?') THEN CAST(longitude AS DOUBLE) END) <= 180
), places AS (
  SELECT row_number() OVER () AS n, URI_ID_du_POI,
         CASE WHEN regexp_full_match(Latitude, '-?[0-9]+(\.[0-9]+)?') THEN CAST(Latitude AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(Longitude, '-?[0-9]+(\.[0-9]+)?') THEN CAST(Longitude AS DOUBLE) END AS lon
  FROM poi_records
), near AS (
  SELECT p.n, s.id_site,
         2 * 6371000 * asin(sqrt(pow(sin(radians(s.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - p.lon) / 2), 2))) AS distance_m
  FROM places p JOIN sites s ON abs(p.lat) <= 90 AND abs(p.lon) <= 180 AND abs(s.lat - p.lat) < 0.02
), best AS (
  SELECT n, min({'distance_m': distance_m, 'id_site': id_site}) AS site FROM near WHERE distance_m <= 2000 GROUP BY n
)
SELECT URI_ID_du_POI, site.id_site AS id_site, site.distance_m AS distance_m FROM places LEFT JOIN best USING (n)
