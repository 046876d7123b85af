SELECT month, grouping(d, os, osa)::INT AS level, d, os, osa, count(DISTINCT gid) AS projects,
       count(*) AS handshakes
FROM activity GROUP BY month, CUBE (d, os, osa)
