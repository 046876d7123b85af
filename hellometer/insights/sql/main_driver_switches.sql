WITH mains AS (
    SELECT gid, month, family FROM activity GROUP BY gid, month, family
    QUALIFY row_number() OVER (PARTITION BY gid, month ORDER BY count(DISTINCT usage_date) DESC, family) = 1
)
SELECT later.month, earlier.family AS from_family, later.family AS to_family, count(*) AS projects,
       count(*) / sum(count(*)) OVER (PARTITION BY later.month, earlier.family) AS share
FROM mains earlier JOIN mains later ON earlier.gid = later.gid AND earlier.month + INTERVAL 1 MONTH = later.month
GROUP BY 1, 2, 3
