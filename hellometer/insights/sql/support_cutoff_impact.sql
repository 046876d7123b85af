WITH running AS (
    SELECT DISTINCT org_id, month, d, version[:2] AS line
    FROM versioned_activity JOIN links USING (gid) WHERE month = '2020-10-01'
),
hit AS (
    SELECT DISTINCT d, cutoff, org_id, month
    FROM (SELECT DISTINCT d, min(line) AS cutoff FROM running GROUP BY org_id, d) JOIN running USING (d)
    WHERE line <= cutoff
)
SELECT d, array_to_string(cutoff, '.') AS release_line, count(*) AS organisations, count(revenue) AS billed_orgs,
       coalesce(sum(revenue), 0)::DECIMAL(28, 2) AS revenue_at_stake
FROM hit LEFT JOIN org_revenue USING (org_id, month) GROUP BY ALL
