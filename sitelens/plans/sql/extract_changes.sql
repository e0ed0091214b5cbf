-- sites added, removed or changed by each extract against the one before it
WITH versions AS (
  SELECT DISTINCT * FROM site_extracts
), dates AS (
  SELECT extract_date AS later, lag(extract_date) OVER (ORDER BY extract_date) AS earlier
  FROM (SELECT DISTINCT extract_date FROM site_extracts)
), pairs AS (
  SELECT d.later, coalesce(n.site_id, o.site_id) AS site_id, o.site_id IS NOT NULL AS was, n.site_id IS NOT NULL AS is_now,
         list_filter([
           CASE WHEN o.nom_op IS DISTINCT FROM n.nom_op THEN 'nom_op' END,
           CASE WHEN o.nom_reg IS DISTINCT FROM n.nom_reg THEN 'nom_reg' END,
           CASE WHEN o.x_lambert_93 IS DISTINCT FROM n.x_lambert_93 THEN 'x_lambert_93' END,
           CASE WHEN o.y_lambert_93 IS DISTINCT FROM n.y_lambert_93 THEN 'y_lambert_93' END,
           CASE WHEN o.latitude IS DISTINCT FROM n.latitude THEN 'latitude' END,
           CASE WHEN o.longitude IS DISTINCT FROM n.longitude THEN 'longitude' END,
           CASE WHEN o.site_2g IS DISTINCT FROM n.site_2g THEN 'site_2g' END,
           CASE WHEN o.site_3g IS DISTINCT FROM n.site_3g THEN 'site_3g' END,
           CASE WHEN o.site_4g IS DISTINCT FROM n.site_4g THEN 'site_4g' END
         ], lambda c: c IS NOT NULL) AS differing
  FROM dates d
  CROSS JOIN (SELECT DISTINCT site_id FROM versions) s
  LEFT JOIN versions o ON o.site_id = s.site_id AND o.extract_date = d.earlier
  LEFT JOIN versions n ON n.site_id = s.site_id AND n.extract_date = d.later
  WHERE d.earlier IS NOT NULL AND (o.site_id IS NOT NULL OR n.site_id IS NOT NULL)
)
SELECT later AS extract_date, site_id,
       CASE WHEN NOT was THEN 'added' WHEN NOT is_now THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN was AND is_now THEN differing ELSE [] END AS changed_columns
FROM pairs
WHERE NOT (was AND is_now) OR len(differing) > 0
