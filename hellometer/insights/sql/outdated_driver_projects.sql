SELECT gid, d, dv, ts AS last_ts, count(*)::INT AS lines_behind
FROM (SELECT * FROM versioned_activity
      QUALIFY row_number() OVER (PARTITION BY gid, d ORDER BY ts DESC, version DESC, dv DESC) = 1)
JOIN (SELECT DISTINCT d, version[:2] AS line FROM versioned_activity) USING (d)
WHERE ts >= '2020-10-01' AND line > version[:2]
GROUP BY ALL HAVING count(*) >= 3
