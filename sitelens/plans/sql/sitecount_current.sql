-- current keyed site-count row per key: each cell from the latest put where it is non-null
SELECT key,
  arg_max(operateur, {'b': batch_id, 'w': write_id}) FILTER (WHERE operateur IS NOT NULL) AS operateur,
  arg_max(region, {'b': batch_id, 'w': write_id}) FILTER (WHERE region IS NOT NULL) AS region,
  arg_max(nb_sites_2g, {'b': batch_id, 'w': write_id}) FILTER (WHERE nb_sites_2g IS NOT NULL) AS nb_sites_2g,
  arg_max(nb_sites_3g, {'b': batch_id, 'w': write_id}) FILTER (WHERE nb_sites_3g IS NOT NULL) AS nb_sites_3g,
  arg_max(nb_sites_4g, {'b': batch_id, 'w': write_id}) FILTER (WHERE nb_sites_4g IS NOT NULL) AS nb_sites_4g
FROM sitecount_writes WHERE key IS NOT NULL
GROUP BY key
