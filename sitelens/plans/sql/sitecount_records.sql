-- every put as a six-field stored record
SELECT key, operateur, region, nb_sites_2g, nb_sites_3g, nb_sites_4g FROM sitecount_writes
