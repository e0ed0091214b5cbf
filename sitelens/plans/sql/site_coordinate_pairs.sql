-- Orange's points per region as (x, y) pairs, by x then y, null first
SELECT nom_reg,
  list({'x': x_lambert_93, 'y': y_lambert_93} ORDER BY x_lambert_93 ASC NULLS FIRST, y_lambert_93 ASC NULLS FIRST) AS coordinates
FROM site_records WHERE lower(nom_op) = lower('orange')
GROUP BY nom_reg
