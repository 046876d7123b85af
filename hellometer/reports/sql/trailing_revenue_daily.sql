WITH sums AS (
    SELECT org_id, category, day, sum(if(usage_date = day, revenue, 0)) AS on_day,
           sum(if(usage_date BETWEEN day - 29 AND day, revenue, 0)) AS in_window
    FROM (SELECT *, DATE '2020-10-01' + unnest(range(32))::INT AS day FROM charges WHERE usage_date >= '2020-10-01')
    GROUP BY ALL
)
SELECT org_id, category, day AS usage_date, on_day::DECIMAL(28, 2) AS daily_revenue,
       in_window::DECIMAL(28, 2) AS trailing_30,
       (sum(in_window) OVER (PARTITION BY org_id, day))::DECIMAL(28, 2) AS org_last_30_days
FROM sums
