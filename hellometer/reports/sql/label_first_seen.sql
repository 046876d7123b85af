SELECT connector, gid, month, min(ts) AS ts, if(min(ts) > first_use, 'existing', 'new') AS status
FROM connector_uses
JOIN (SELECT connector, gid, min(ts) AS first_use FROM connector_uses GROUP BY ALL) USING (connector, gid)
WHERE month BETWEEN '2020-05-01' AND '2020-10-01' AND processed_date BETWEEN '2020-05-01' AND '2020-11-01'
GROUP BY connector, gid, month, first_use
