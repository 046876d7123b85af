SELECT org_id, month, sum(revenue)::DECIMAL(28, 2) AS revenue
FROM charges WHERE usage_date >= last_day(month) - 29 GROUP BY ALL
