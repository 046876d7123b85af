WITH active AS (SELECT gid AS id, count(*) AS affected_rows FROM handshakes WHERE gid IS NOT NULL GROUP BY ALL),
listed AS (
    SELECT group_id.oid AS id, count(DISTINCT group_org_id.oid) AS owners,
           count(DISTINCT group_internal_flag) AS flags
    FROM projects GROUP BY ALL
)
SELECT 'unknown_project' AS problem, * FROM active ANTI JOIN listed USING (id)
UNION ALL
SELECT if(owners = 0, 'no_organisation', 'several_organisations'), active.*
FROM active JOIN listed USING (id) WHERE owners <> 1
UNION ALL
SELECT if(flags = 0, 'no_flag', 'conflicting_flags'), active.* FROM active JOIN listed USING (id) WHERE flags <> 1
UNION ALL
SELECT 'billed_without_project', org_id.oid, count(*)
FROM billing_daily ANTI JOIN projects ON org_id.oid = group_org_id.oid
WHERE org_id.oid IS NOT NULL GROUP BY ALL
