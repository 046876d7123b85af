SELECT * EXCLUDE (connector) FROM weekly_report WHERE connector = 'kafka' AND week >= '2020-09-21'
