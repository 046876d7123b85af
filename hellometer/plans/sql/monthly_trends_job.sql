WITH history AS (SELECT * FROM loadable_monthly_rows WHERE month BETWEEN '2020-03-01' AND '2020-10-01')
SELECT year(month)::INT AS y, month(month)::INT AS m, family AS d, count(DISTINCT gid) AS gid_count, min(ts) AS ts
FROM history WHERE month >= (SELECT max(month) - INTERVAL 6 MONTH FROM history)
GROUP BY month, family
