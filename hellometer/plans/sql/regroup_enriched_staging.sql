WITH staging AS (
    SELECT d, dv, gid, os, osa, osv, p, sv, a, day(ts)::INT AS day, month(ts)::INT AS month,
           year(ts)::INT AS year, max(ts) AS ts
    FROM daily_entries WHERE audience = 'external' GROUP BY ALL
)
SELECT * EXCLUDE (a, ts), max(ts) AS ts, count(*) AS staged_rows
FROM staging LEFT JOIN parsed_daily USING (d, p) GROUP BY ALL
