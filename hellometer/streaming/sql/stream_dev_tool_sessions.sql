WITH moments AS (
    SELECT tool, gid, ts, count(*) AS copies,
           ts - lag(ts) OVER (PARTITION BY tool, gid ORDER BY ts) > INTERVAL 30 MINUTE AS after_pause
    FROM tool_uses WHERE ts IS NOT NULL AND gid IS NOT NULL GROUP BY tool, gid, ts
)
SELECT tool, gid, min(ts) AS first_ts, max(ts) AS last_ts, sum(copies)::BIGINT AS handshakes
FROM (SELECT *, count(*) FILTER (WHERE after_pause) OVER (PARTITION BY tool, gid ORDER BY ts) AS pauses FROM moments)
GROUP BY tool, gid, pauses
