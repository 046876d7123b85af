SELECT r.* EXCLUDE (month, family, ts), 10 AS m, 2020 AS y, ts, x.* EXCLUDE (d, p)
FROM loadable_monthly_rows r LEFT JOIN parsed_monthly x USING (d, p)
WHERE month = '2020-10-01'
