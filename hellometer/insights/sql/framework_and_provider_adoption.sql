WITH uses AS (
    SELECT DISTINCT month, gid, unnest(['framework', 'provider']) AS kind,
           unnest([coalesce(fr, fr_name), prov]) AS name
    FROM activity JOIN parsed_monthly USING (d, p)
)
SELECT m.month, kind, name, projects,
       count(DISTINCT gid) - count(DISTINCT gid) FILTER (WHERE u.month < m.month) AS new_projects,
       count(DISTINCT gid) AS projects_to_date
FROM (SELECT month, kind, name, count(*) AS projects FROM uses WHERE name <> '' GROUP BY ALL) m
JOIN uses u USING (kind, name)
WHERE u.month <= m.month
GROUP BY 1, 2, 3, 4
