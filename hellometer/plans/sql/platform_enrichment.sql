SELECT * FROM (SELECT d, p, count(*) AS handshakes FROM handshakes GROUP BY ALL)
LEFT JOIN parsed_monthly USING (d, p)
