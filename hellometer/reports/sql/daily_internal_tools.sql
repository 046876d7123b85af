SELECT d, dv, gid, os, osa, osv, p, sv, a, day(ts)::INT AS day, month(ts)::INT AS month, year(ts)::INT AS year, ts
FROM daily_rows WHERE audience = 'internal' AND ts < '2020-11-18'
