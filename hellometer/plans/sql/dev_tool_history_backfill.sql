SELECT * EXCLUDE (month) FROM tool_report
