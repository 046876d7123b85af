WITH arrivals AS (
    SELECT month, gid, greatest(try_cast(processed_date AS DATE) - next_month, 0)::INT AS delay, count(*) AS copies
    FROM activity
    WHERE regexp_full_match(processed_date, '\d{4}-\d\d-\d\d') AND try_cast(processed_date AS DATE) >= month
    GROUP BY ALL
)
SELECT month, wait_days, (sum(copies) FILTER (WHERE delay <= wait_days))::BIGINT AS handshakes,
       count(DISTINCT gid) FILTER (WHERE delay <= wait_days) AS projects,
       handshakes / sum(copies) AS share_of_handshakes, projects / count(DISTINCT gid) AS share_of_projects
FROM (SELECT DISTINCT month, delay AS wait_days FROM arrivals) JOIN arrivals USING (month)
GROUP BY month, wait_days
