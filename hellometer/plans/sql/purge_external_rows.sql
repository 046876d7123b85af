SELECT d, dv, gid, os, osa, osv, p, sv, a, usage_date, max(ts) AS ts
FROM daily_entries WHERE audience = 'internal' OR usage_date NOT BETWEEN '2020-10-01' AND '2020-10-31'
GROUP BY ALL
