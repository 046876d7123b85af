SELECT tool, date_trunc('month', adopted)::DATE AS adoption_month, count(*) AS adopters,
       count(*) FILTER (WHERE first_paid - adopted BETWEEN 1 AND 60) AS converted,
       converted / adopters AS conversion_rate
FROM (SELECT tool, org_id, min(usage_date) AS adopted FROM tool_uses JOIN links USING (gid) GROUP BY ALL)
LEFT JOIN (SELECT org_id, min(usage_date) AS first_paid FROM charges GROUP BY ALL) USING (org_id)
WHERE adopted BETWEEN '2020-05-01' AND '2020-08-31' AND NOT coalesce(first_paid <= adopted, false)
GROUP BY 1, 2
