WITH used AS (SELECT DISTINCT connector, gid, week FROM connector_uses WHERE ts IS NOT NULL AND gid IS NOT NULL),
weeks AS (
    SELECT connector, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS monday
    FROM used GROUP BY connector
),
standing AS (
    SELECT connector, monday, gid, bool_or(week = monday) AS now, bool_or(week = monday - 7) AS last_week,
           bool_or(week < monday) AS ever
    FROM weeks JOIN used USING (connector) GROUP BY ALL
)
SELECT connector, monday AS week, count(*) FILTER (WHERE now) AS active_projects,
       count(*) FILTER (WHERE now AND NOT ever) AS new_projects,
       count(*) FILTER (WHERE now AND last_week) AS retained_projects,
       count(*) FILTER (WHERE now AND ever AND NOT last_week) AS returned_projects,
       count(*) FILTER (WHERE last_week AND NOT now) AS lost_projects
FROM standing GROUP BY ALL
