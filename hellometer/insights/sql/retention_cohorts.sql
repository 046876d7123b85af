WITH followed AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT max(month) FROM activity), INTERVAL 1 MONTH))::DATE
                  AS month
    FROM (SELECT family, gid, min(month) AS cohort_month FROM activity GROUP BY ALL)
)
SELECT family, cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
       count(*) AS cohort_projects, count(active) AS active_projects, count(active) / count(*) AS retention
FROM followed
LEFT JOIN (SELECT DISTINCT family, gid, month, true AS active FROM activity) USING (family, gid, month)
GROUP BY ALL
