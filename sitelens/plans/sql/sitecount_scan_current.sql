-- current key, operateur and nb_sites_4g per key
SELECT key,
  arg_max(operateur, {'b': batch_id, 'w': write_id}) FILTER (WHERE operateur IS NOT NULL) AS operateur,
  arg_max(nb_sites_4g, {'b': batch_id, 'w': write_id}) FILTER (WHERE nb_sites_4g IS NOT NULL) AS nb_sites_4g
FROM sitecount_writes WHERE key IS NOT NULL
GROUP BY key
