-- Orange's points per region as '(x, y)' texts
SELECT nom_reg, list(t ORDER BY t) AS coordinates
FROM (SELECT nom_reg, '(' || coalesce(x_lambert_93, 'null') || ', ' || coalesce(y_lambert_93, 'null') || ')' AS t
      FROM site_records WHERE lower(nom_op) = lower('orange'))
GROUP BY nom_reg
