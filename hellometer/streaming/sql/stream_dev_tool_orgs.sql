SELECT tool, month, count(DISTINCT org_id) FILTER (WHERE paid) AS paid_orgs,
       count(DISTINCT org_id) - paid_orgs AS free_orgs
FROM tool_uses JOIN links USING (gid) LEFT JOIN paid_months USING (org_id, month)
WHERE ts IS NOT NULL GROUP BY tool, month
