SELECT gid, d, a, usage_date AS change_date, array_to_string(before, '.') AS from_version,
       array_to_string(highest, '.') AS to_version, if(highest > before, 'upgrade', 'downgrade') AS direction,
       gap_days
FROM (
    SELECT gid, d, a, usage_date, max(version) AS highest, lag(max(version)) OVER days AS before,
           (usage_date - lag(usage_date) OVER days)::INT AS gap_days
    FROM versioned_activity GROUP BY gid, d, a, usage_date
    WINDOW days AS (PARTITION BY gid, d, a ORDER BY usage_date)
)
WHERE highest <> before
