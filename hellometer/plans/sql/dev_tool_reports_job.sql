SELECT * EXCLUDE (report_month) FROM tool_report WHERE report_month = '2020-10-01'
