SELECT connector, gid, ts AS first_ts, d, dv, max(ts) OVER (PARTITION BY connector, gid) AS last_ts
FROM connector_uses WHERE ts IS NOT NULL AND gid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY connector, gid ORDER BY ts, d NULLS FIRST, dv NULLS FIRST) = 1
