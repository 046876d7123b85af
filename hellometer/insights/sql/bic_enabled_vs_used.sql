WITH snapshots AS (
    SELECT date_trunc('week', date)::DATE AS week, group_id AS gid, bi_connector
    FROM cluster_history WHERE date IS NOT NULL
),
standing AS (
    SELECT * FROM (SELECT DISTINCT week, gid, true AS enabled FROM snapshots WHERE bi_connector)
    FULL JOIN (SELECT DISTINCT week, gid, true AS used FROM connector_uses WHERE connector = 'bic')
    USING (week, gid)
)
SELECT week, count(gid) FILTER (WHERE enabled AND used) AS enabled_and_using,
       count(gid) FILTER (WHERE used IS NULL) AS enabled_only,
       count(gid) FILTER (WHERE enabled IS NULL) AS using_only
FROM (SELECT DISTINCT week FROM snapshots) LEFT JOIN standing USING (week) GROUP BY week
