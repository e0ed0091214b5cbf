-- each flag as 1 when set, else null
SELECT id_site, CASE WHEN regexp_full_match(site_2g, '\+?0*1(\.[0-9]*)?') THEN 1 END AS ind_2g, CASE WHEN regexp_full_match(site_3g, '\+?0*1(\.[0-9]*)?') THEN 1 END AS ind_3g, CASE WHEN regexp_full_match(site_4g, '\+?0*1(\.[0-9]*)?') THEN 1 END AS ind_4g
FROM site_records
