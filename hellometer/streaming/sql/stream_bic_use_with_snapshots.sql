SELECT DISTINCT gid, usage_date, cluster_id
FROM connector_uses JOIN cluster_history ON gid = group_id AND date BETWEEN usage_date - 1 AND usage_date
WHERE connector = 'bic' AND bi_connector AND cluster_id IS NOT NULL
