WITH sent AS (
    SELECT *, bool_and(audience = 'internal') OVER (PARTITION BY month, gid) AS tools_only
    FROM (SELECT *, date_trunc('month', ts)::DATE AS month FROM daily_entries WHERE gid IS NOT NULL)
)
SELECT month, match_text AS tool, count(DISTINCT gid) AS projects,
       count(DISTINCT (gid, usage_date)) AS project_days,
       count(DISTINCT gid) FILTER (WHERE tools_only) AS tool_only_projects
FROM sent JOIN rules_met USING (a) WHERE rule_set = 'daily_vendor' GROUP BY ALL
