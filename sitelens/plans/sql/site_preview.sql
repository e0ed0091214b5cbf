-- first five rows by every column in table order, null first
SELECT * FROM site_records
ORDER BY id_site ASC NULLS FIRST, code_op ASC NULLS FIRST, nom_op ASC NULLS FIRST, num_site ASC NULLS FIRST, nom_reg ASC NULLS FIRST, nom_dep ASC NULLS FIRST, insee_dep ASC NULLS FIRST, nom_com ASC NULLS FIRST, insee_com ASC NULLS FIRST, x_lambert_93 ASC NULLS FIRST, y_lambert_93 ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, site_2g ASC NULLS FIRST, site_3g ASC NULLS FIRST, site_4g ASC NULLS FIRST, date_maj ASC NULLS FIRST
LIMIT 5
