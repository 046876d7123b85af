SELECT d, dv, gid, os, osa, osv, p, sv, a, day(ts)::INT AS day, month(ts)::INT AS month, year(ts)::INT AS year,
       max(ts) AS ts
FROM daily_entries WHERE usage_date < '2020-11-18' GROUP BY ALL
