WITH timed AS (SELECT * FROM handshakes WHERE ts IS NOT NULL AND gid IS NOT NULL),
totals AS (
    SELECT gid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS handshakes,
           count(DISTINCT usage_date)::INT AS active_days,
           first(sv ORDER BY ts DESC, sv DESC) FILTER (WHERE sv IS NOT NULL) AS server_version
    FROM timed GROUP BY gid
),
streaks AS (
    SELECT DISTINCT gid, (max(count(DISTINCT usage_date)) OVER (PARTITION BY gid))::INT AS longest_streak
    FROM (SELECT *, usage_date - (dense_rank() OVER (PARTITION BY gid ORDER BY usage_date))::INT AS island
          FROM timed)
    GROUP BY gid, island
),
mains AS (
    SELECT gid, d AS main_driver FROM timed WHERE d IS NOT NULL GROUP BY gid, d
    QUALIFY row_number() OVER (PARTITION BY gid ORDER BY count(*) DESC, d) = 1
),
toolboxes AS (
    SELECT gid, string_agg(DISTINCT tool, ',' ORDER BY tool) AS used FROM tool_uses WHERE ts IS NOT NULL GROUP BY gid
)
SELECT gid, (SELECT min(org_id) FROM links WHERE links.gid = totals.gid) AS org_id, first_ts, last_ts, handshakes,
       active_days, longest_streak, main_driver, server_version, coalesce(used, '') AS tools
FROM totals JOIN streaks USING (gid) LEFT JOIN mains USING (gid) LEFT JOIN toolboxes USING (gid)
