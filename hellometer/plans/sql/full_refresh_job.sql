WITH full_days AS (SELECT * FROM daily_rows WHERE ts < '2020-11-18'),
october AS (SELECT * FROM loadable_monthly_rows WHERE month = '2020-10-01'),
weeks AS (SELECT * FROM weekly_report WHERE week >= '2020-09-21')
SELECT 'daily' AS job, 'stats_internal_daily' AS table_name, count(*) AS row_count
FROM full_days WHERE audience = 'internal'
UNION ALL SELECT 'daily', 'stats_external_daily', count(*) FROM full_days WHERE audience = 'external'
UNION ALL SELECT 'monthly', unnest(['drivers_monthly', 'drivers_latest_month']), count(*) FROM october
UNION ALL SELECT 'monthly', 'drivers_monthly_trends_new', count(DISTINCT family) FROM october
UNION ALL SELECT 'connectors', 'spark_monthly_new_vs_existing', count(*)
          FROM new_vs_existing_report WHERE connector = 'spark'
UNION ALL SELECT 'connectors', 'kafka_monthly_new_vs_existing', count(*)
          FROM new_vs_existing_report WHERE connector = 'kafka'
UNION ALL SELECT 'connectors', 'spark_weekly', count(*) FROM weeks WHERE connector = 'spark'
UNION ALL SELECT 'connectors', 'kafka_weekly', count(*) FROM weeks WHERE connector = 'kafka'
UNION ALL SELECT 'connectors', 'bic_usage_weekly', count(*) FROM weeks WHERE connector = 'bic'
UNION ALL SELECT 'connectors', 'kafka_sink_source_monthly', count(*) FROM kafka_roles_report
UNION ALL SELECT 'connectors', 'bic_active_clusters', count(*) FROM cluster_report
UNION ALL SELECT 'dev_tools', unnest(['compass', 'vscode', 'new_shell']) || '_monthly_free_paid', 1
