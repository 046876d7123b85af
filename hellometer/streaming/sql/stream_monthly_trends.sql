SELECT year(month)::INT AS y, month(month)::INT AS m, family AS d, count(DISTINCT gid) AS gid_count, min(ts) AS ts
FROM monthly_rows GROUP BY month, family
