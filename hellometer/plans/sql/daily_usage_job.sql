SELECT r.* EXCLUDE (usage_date, ts, c), day(ts)::INT AS day, month(ts)::INT AS month, year(ts)::INT AS year, ts,
       x.* EXCLUDE (d, p)
FROM daily_rows r LEFT JOIN parsed_daily x ON audience = 'external' AND r.d = x.d AND r.p = x.p
WHERE ts < '2020-11-18'
