WITH weights AS (
    SELECT *, days / sum(days) OVER (PARTITION BY org_id, month) AS portion
    FROM (SELECT org_id, month, d, count(DISTINCT (gid, usage_date)) AS days
          FROM activity JOIN links USING (gid) GROUP BY ALL)
)
SELECT month, d, count(*) AS organisations, sum(revenue::DOUBLE * coalesce(portion, 1)) AS attributed_revenue,
       sum(revenue)::DECIMAL(28, 2) AS touched_revenue
FROM org_revenue LEFT JOIN weights USING (org_id, month) GROUP BY ALL
