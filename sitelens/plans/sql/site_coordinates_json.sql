-- Orange's coordinate texts per region as compact JSON text
SELECT nom_reg, CAST(to_json(list(concat_ws(', ', x_lambert_93, y_lambert_93) ORDER BY concat_ws(', ', x_lambert_93, y_lambert_93))) AS VARCHAR) AS coordinates
FROM site_records WHERE lower(nom_op) = lower('orange')
GROUP BY nom_reg
