SELECT * EXCLUDE (tool, report_month) FROM tool_report WHERE tool = 'compass' AND report_month = '2020-10-01'
