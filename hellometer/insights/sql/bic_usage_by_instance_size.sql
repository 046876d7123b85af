WITH sizes AS (
    SELECT group_id, date, max(try_cast(ca_instance_size[2:] AS INT)) AS largest FROM cluster_history
    WHERE regexp_full_match(ca_instance_size, 'M[0-9]{1,4}') AND date IS NOT NULL GROUP BY ALL
)
SELECT week, if(usage_date - date <= 7, largest, NULL) AS size, count(*) AS handshakes,
       count(DISTINCT gid) AS projects
FROM connector_uses ASOF LEFT JOIN sizes ON gid = group_id AND usage_date >= date
WHERE connector = 'bic' AND ts IS NOT NULL AND gid IS NOT NULL
GROUP BY ALL
