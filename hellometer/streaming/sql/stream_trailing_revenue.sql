SELECT org_id, window_end, sum(revenue)::DECIMAL(28, 2) AS trailing_30,
       sum(if(category = 'support', revenue, 0))::DECIMAL(28, 2) AS support_30
FROM (SELECT *, usage_date + unnest(range(30))::INT AS window_end FROM charges)
WHERE window_end <= '2020-11-17' GROUP BY ALL
