WITH grid AS (
    SELECT family, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT DISTINCT family, min(month) OVER () AS first_month, max(month) OVER () AS last_month FROM activity)
),
counts AS (
    SELECT month, family, count(DISTINCT gid) AS projects
    FROM grid LEFT JOIN activity USING (month, family) GROUP BY ALL
)
SELECT month, family, projects, projects / total AS share,
       projects / nullif(lag(projects) OVER (PARTITION BY family ORDER BY month), 0) - 1 AS growth,
       (rank() OVER (PARTITION BY month ORDER BY projects DESC))::INT AS rank
FROM counts LEFT JOIN (SELECT month, count(DISTINCT gid) AS total FROM activity GROUP BY ALL) USING (month)
