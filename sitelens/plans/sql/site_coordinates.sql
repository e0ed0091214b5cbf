-- Orange's coordinate texts per region, sorted, duplicates kept
SELECT nom_reg, list(concat_ws(', ', x_lambert_93, y_lambert_93) ORDER BY concat_ws(', ', x_lambert_93, y_lambert_93)) AS coordinates
FROM site_records WHERE lower(nom_op) = lower('orange')
GROUP BY nom_reg
