WITH roles AS (
    SELECT gid, ts, regexp_extract(d, '\|(sink|source)$', 1) AS role
    FROM connector_uses WHERE connector = 'kafka' AND ts IS NOT NULL AND gid IS NOT NULL
),
journeys AS (
    SELECT entry, last_generic, min(ts) AS upgrade, count(DISTINCT role) AS roles_taken
    FROM (SELECT gid, min(ts) AS entry, max(ts) AS last_generic FROM roles WHERE role = '' GROUP BY gid) e
    LEFT JOIN roles r ON e.gid = r.gid AND role <> '' AND ts > entry
    GROUP BY e.gid, entry, last_generic
)
SELECT date_trunc('month', entry)::DATE AS entry_month, count(*) AS entered, count(upgrade) AS upgraded,
       count(*) FILTER (WHERE roles_taken = 2) AS both_roles,
       count(*) FILTER (WHERE NOT last_generic > upgrade) AS completed,
       avg(upgrade::DATE - entry::DATE) AS mean_days
FROM journeys GROUP BY ALL
