SELECT * EXCLUDE (month, family, ts), 10 AS m, 2020 AS y, ts FROM monthly_rows WHERE month = '2020-10-01'
