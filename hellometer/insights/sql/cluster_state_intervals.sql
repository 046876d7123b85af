WITH days AS (
    SELECT cluster_id, date, coalesce(bool_or(bi_connector), false) AS enabled, max(ca_instance_size) AS size
    FROM cluster_history WHERE cluster_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY cluster_id ORDER BY date)
              - row_number() OVER (PARTITION BY cluster_id, enabled, size ORDER BY date) AS island
    FROM days
)
SELECT cluster_id, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY cluster_id ORDER BY min(date)) AS valid_to,
       max(date) AS last_seen, count(*) AS days_seen, enabled AS bi_connector, size AS instance_size
FROM islands GROUP BY cluster_id, enabled, size, island
