WITH spans AS (
    SELECT connector, (max(usage_date) - min(usage_date))::INT AS days, max(usage_date) < '2020-10-19' AS gone
    FROM connector_uses WHERE gid IS NOT NULL AND ts < '2020-11-18' GROUP BY connector, gid
),
steps AS (
    SELECT connector, duration_days, count(*) FILTER (WHERE days >= duration_days) AS at_risk,
           count(*) FILTER (WHERE days = duration_days AND gone) AS ended,
           count(*) FILTER (WHERE days = duration_days AND NOT gone) AS censored
    FROM (SELECT DISTINCT connector, days AS duration_days FROM spans) JOIN spans USING (connector) GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY connector ORDER BY duration_days) AS survival FROM steps
