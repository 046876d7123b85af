WITH counts AS (
    SELECT range::DATE AS month, count(ts) AS usage_rows,
           count(*) FILTER (WHERE NOT regexp_full_match(gid, '[0-9a-fA-F]{24}')) AS bad_rows
    FROM range(DATE '2019-10-01', DATE '2020-11-01', INTERVAL 1 MONTH) LEFT JOIN monthly_rows r ON r.month = range
    GROUP BY range
)
SELECT month, CASE WHEN usage_rows = 0 THEN 'empty' WHEN bad_rows > 0 THEN 'refused' ELSE 'loaded' END AS status,
       usage_rows, bad_rows, if(bad_rows = 0, usage_rows, 0) AS stored_rows
FROM counts
