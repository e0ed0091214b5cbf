-- the five columns the counts need
SELECT nom_op AS operateur, nom_reg AS region, site_2g, site_3g, site_4g FROM site_records
