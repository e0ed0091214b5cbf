-- every carrier's coordinate texts per region
SELECT nom_op, nom_reg, list(concat_ws(', ', x_lambert_93, y_lambert_93) ORDER BY concat_ws(', ', x_lambert_93, y_lambert_93)) AS coordinates
FROM site_records
GROUP BY nom_op, nom_reg
