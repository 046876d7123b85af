WITH RECURSIVE steps AS (
    SELECT DISTINCT d, lag(max(version)) OVER (PARTITION BY gid, d ORDER BY usage_date) AS src, max(version) AS dst
    FROM versioned_activity GROUP BY gid, d, usage_date
),
walks AS (
    SELECT d, dst AS origin, dst AS reached, 0 AS hops FROM steps
    UNION
    SELECT w.d, origin, dst, hops + 1 FROM walks w JOIN steps s ON w.d = s.d AND reached = src AND src < dst
)
SELECT d, array_to_string(origin, '.') AS version, array_to_string(reached, '.') AS target, hops
FROM walks QUALIFY row_number() OVER (PARTITION BY d, origin ORDER BY reached DESC, hops) = 1
