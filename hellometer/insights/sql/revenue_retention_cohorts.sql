WITH followed AS (
    SELECT org_id, min(r.month) AS cohort_month,
           unnest(generate_series(min(r.month), DATE '2020-10-01', INTERVAL 1 MONTH))::DATE AS month
    FROM org_revenue r GROUP BY org_id
),
totals AS (
    SELECT cohort_month, month, count(r.revenue) AS paying_orgs,
           coalesce(sum(r.revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM followed LEFT JOIN org_revenue r USING (org_id, month) GROUP BY 1, 2
)
SELECT t.*, t.revenue::DOUBLE / nullif(base.revenue, 0)::DOUBLE AS net_retention
FROM totals t
LEFT JOIN totals base
ON base.cohort_month = t.cohort_month AND base.month = t.cohort_month + INTERVAL 1 MONTH AND base.month <= t.month
