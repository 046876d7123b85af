WITH checked AS (
    SELECT h.d, h.p, gid, h.p IS NOT NULL AND x.p IS NULL AS failed, count(*) OVER (PARTITION BY h.d, h.p) AS copies
    FROM handshakes h JOIN driver_catalog ON h.d = driver_name
    LEFT JOIN parsed_monthly x ON h.d = x.d AND h.p = x.p
    WHERE monthly_style <> 'none'
)
SELECT d, count(*) AS handshakes, count(*) - count(p) AS missing_rows, count(*) FILTER (WHERE failed) AS failed_rows,
       count(DISTINCT gid) FILTER (WHERE failed) AS failed_projects,
       first(p ORDER BY copies DESC, p) FILTER (WHERE failed) AS top_failure
FROM checked GROUP BY d
