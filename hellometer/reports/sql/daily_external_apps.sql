SELECT d, dv, gid, os, osa, osv, p, sv, day(ts)::INT AS day, month(ts)::INT AS month, year(ts)::INT AS year, ts,
       x.* EXCLUDE (d, p)
FROM daily_rows LEFT JOIN parsed_daily x USING (d, p) WHERE audience = 'external' AND ts < '2020-11-18'
