SELECT connector, org_id, adoption_date,
       sum(if(usage_date BETWEEN adoption_date - 30 AND adoption_date - 1, revenue, 0))::DECIMAL(28, 2)
           AS revenue_before,
       sum(if(usage_date BETWEEN adoption_date AND adoption_date + 29, revenue, 0))::DECIMAL(28, 2)
           AS revenue_after,
       revenue_after::DOUBLE / nullif(revenue_before, 0)::DOUBLE AS ratio
FROM (SELECT connector, org_id, min(usage_date) AS adoption_date
      FROM connector_uses JOIN links USING (gid) GROUP BY ALL)
LEFT JOIN charges USING (org_id)
WHERE adoption_date BETWEEN '2020-05-01' AND '2020-10-19'
GROUP BY 1, 2, 3
