SELECT table_name, period, count(*) AS row_count, sum(figure)::BIGINT AS total
FROM (
    SELECT connector || '_monthly_new_vs_existing', make_date(year, month, 1), count_projects
    FROM new_vs_existing_report
    UNION ALL
    SELECT replace(connector, 'bic', 'bic_usage') || '_weekly', week::DATE, groups_count
    FROM weekly_report WHERE week >= '2020-09-21'
    UNION ALL
    SELECT 'kafka_sink_source_monthly', make_date(year, month, 1), count_groups FROM kafka_roles_report
    UNION ALL
    SELECT 'bic_active_clusters', date::DATE, clusters_with_bi_connector FROM cluster_report
) stored (table_name, period, figure)
GROUP BY ALL
