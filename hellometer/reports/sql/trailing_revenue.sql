SELECT org_id, sum(if(usage_date BETWEEN '2020-10-02' AND '2020-10-31', revenue, 0))::DECIMAL(28, 2) AS last_30_days
FROM charges WHERE usage_date >= '2020-10-01' GROUP BY org_id
