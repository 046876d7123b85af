SELECT d, dv, if(malformed_id, gid, lower(gid)) AS gid, os, osa, osv, p, sv, 10 AS m, 2020 AS y, ts,
       x.* EXCLUDE (d, p), malformed_id
FROM (SELECT *, regexp_full_match(gid, '[0-9a-fA-F]{24}') IS FALSE AS malformed_id FROM monthly_rows)
LEFT JOIN parsed_monthly x USING (d, p)
WHERE month = '2020-10-01'
