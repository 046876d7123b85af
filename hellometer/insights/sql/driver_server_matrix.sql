SELECT month, d, dv,
       count(DISTINCT gid) FILTER (WHERE sv LIKE '3.4.%') AS server_3_4,
       count(DISTINCT gid) FILTER (WHERE sv LIKE '3.6.%') AS server_3_6,
       count(DISTINCT gid) FILTER (WHERE sv LIKE '4.0.%') AS server_4_0,
       count(DISTINCT gid) FILTER (WHERE sv LIKE '4.2.%') AS server_4_2,
       count(DISTINCT gid) FILTER (WHERE sv LIKE '4.4.%') AS server_4_4,
       count(DISTINCT gid) FILTER (WHERE sv IS NULL OR sv[:4] NOT IN ('3.4.', '3.6.', '4.0.', '4.2.', '4.4.'))
           AS server_other,
       count(DISTINCT gid) AS projects
FROM activity GROUP BY ALL
