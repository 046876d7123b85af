SELECT month, d, (row_number() OVER (PARTITION BY month, d ORDER BY projects DESC, dv))::INT AS rank,
       dv, projects, projects / total AS share
FROM (SELECT month, d, dv, count(DISTINCT gid) AS projects FROM activity WHERE dv IS NOT NULL GROUP BY ALL)
JOIN (SELECT month, d, count(DISTINCT gid) AS total FROM activity WHERE dv IS NOT NULL GROUP BY ALL)
USING (month, d)
QUALIFY rank <= 5
