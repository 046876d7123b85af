SELECT d, dv, min(adopted) AS first_date, count(*) AS projects,
       list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag_days,
       list(lag_days ORDER BY lag_days)[(9 * count(*) + 9) // 10] AS p90_lag_days,
       count(*) FILTER (WHERE lag_days <= 30) AS within_30_days
FROM (SELECT *, (adopted - min(adopted) OVER (PARTITION BY d, dv))::INT AS lag_days
      FROM (SELECT d, dv, gid, min(usage_date) AS adopted FROM activity WHERE dv IS NOT NULL GROUP BY ALL))
GROUP BY d, dv
