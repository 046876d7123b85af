SELECT month, family, count(DISTINCT org_id) FILTER (WHERE paid) AS paid_orgs,
       count(DISTINCT org_id) - paid_orgs AS free_orgs, paid_orgs / count(DISTINCT org_id) AS paid_share
FROM activity JOIN links USING (gid) LEFT JOIN paid_months USING (org_id, month)
WHERE month BETWEEN '2020-04-01' AND '2020-10-01'
GROUP BY month, family
