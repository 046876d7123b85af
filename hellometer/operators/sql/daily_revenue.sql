SELECT org_id, category, usage_date, sum(revenue)::DECIMAL(28, 2) AS daily_revenue FROM charges GROUP BY ALL
