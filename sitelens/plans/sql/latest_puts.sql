-- the latest whole put per key
SELECT key, operateur, region, nb_sites_2g, nb_sites_3g, nb_sites_4g, batch_id, write_id, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_id DESC, write_id DESC) AS rn
      FROM sitecount_writes WHERE key IS NOT NULL)
WHERE rn = 1
