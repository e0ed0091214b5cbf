-- Orange's coordinate texts per region in chunks by their first three characters, each chunk sorted
SELECT nom_reg, substr(t, 1, 3) AS chunk, list(t ORDER BY t) AS coordinates
FROM (SELECT nom_reg, concat_ws(', ', x_lambert_93, y_lambert_93) AS t
      FROM site_records WHERE lower(nom_op) = lower('orange'))
GROUP BY nom_reg, substr(t, 1, 3)
