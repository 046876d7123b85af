SELECT * EXCLUDE (connector) FROM weekly_report WHERE connector = 'bic' AND week >= '2020-09-21'
