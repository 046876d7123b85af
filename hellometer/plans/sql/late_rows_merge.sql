WITH merged AS (
    SELECT month, d, dv, gid, os, osa, osv, p, sv, max(ts) FILTER (WHERE timely) AS old_ts, max(ts) AS ts
    FROM customer_handshakes WHERE processed_date >= month::VARCHAR
    GROUP BY ALL HAVING NOT bool_and(timely)
)
SELECT * EXCLUDE (old_ts, ts),
       CASE WHEN old_ts IS NULL THEN 'insert' WHEN ts = old_ts THEN 'unchanged' ELSE 'update' END AS action,
       old_ts, ts
FROM merged
