WITH days AS (
    SELECT family, unnest(generate_series(first_day, (SELECT max(usage_date) FROM activity), INTERVAL 1 DAY))::DATE
                       AS day
    FROM (SELECT family, min(usage_date) AS first_day FROM activity GROUP BY ALL)
),
reach AS (SELECT *, unnest(range(30))::INT AS age FROM (SELECT DISTINCT family, gid, usage_date FROM activity))
SELECT days.family, day AS usage_date, count(DISTINCT gid) FILTER (WHERE age < 1) AS projects_1d,
       count(DISTINCT gid) FILTER (WHERE age < 7) AS projects_7d, count(DISTINCT gid) AS projects_30d
FROM days LEFT JOIN reach ON days.family = reach.family AND day = reach.usage_date + age
GROUP BY 1, 2
