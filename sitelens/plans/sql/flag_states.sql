-- whether each flag is set
SELECT id_site, regexp_full_match(site_2g, '\+?0*1(\.[0-9]*)?') AS is_2g, regexp_full_match(site_3g, '\+?0*1(\.[0-9]*)?') AS is_3g, regexp_full_match(site_4g, '\+?0*1(\.[0-9]*)?') AS is_4g
FROM site_records
