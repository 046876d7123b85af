SELECT * EXCLUDE (connector) FROM weekly_report WHERE connector = 'spark' AND week >= '2020-09-21'
