-- the records of the last write batch
SELECT key, operateur, region, nb_sites_2g, nb_sites_3g, nb_sites_4g FROM sitecount_writes
WHERE batch_id = (SELECT max(batch_id) FROM sitecount_writes)
