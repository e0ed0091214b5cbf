-- each site's 'x, y' text
SELECT id_site, concat_ws(', ', x_lambert_93, y_lambert_93) AS coordinates FROM site_records
