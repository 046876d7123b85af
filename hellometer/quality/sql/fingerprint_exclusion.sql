WITH tuples AS (
    SELECT DISTINCT unnest(['all', 'any']) AS mode, month, ts, d, dv, gid, os, osa, osv, p, sv
    FROM customer_handshakes
),
kept AS (
    SELECT * FROM tuples
    EXCEPT
    SELECT * FROM tuples
    WHERE d LIKE '%java%' AND osv LIKE '3T%'
      AND if(mode = 'all', dv LIKE '018%' AND dv LIKE '019%', dv LIKE '018%' OR dv LIKE '019%')
)
SELECT mode, month, d, coalesce(k.size, 0) AS kept_rows, t.size - kept_rows AS removed_rows,
       coalesce(k.reach, 0) AS kept_projects, t.reach - kept_projects AS lost_projects
FROM (SELECT mode, month, d, count(*) AS size, count(DISTINCT gid) AS reach FROM tuples GROUP BY ALL) t
LEFT JOIN (SELECT mode, month, d, count(*) AS size, count(DISTINCT gid) AS reach FROM kept GROUP BY ALL) k
USING (mode, month, d)
