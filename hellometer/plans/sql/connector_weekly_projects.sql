SELECT * FROM weekly_report WHERE week >= '2020-09-21'
