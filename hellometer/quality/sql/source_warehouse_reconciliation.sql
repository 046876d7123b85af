WITH sent AS (SELECT ts, d, dv, gid, os, osa, osv, p, sv, a FROM batch_entries WHERE ts >= '2020-09-01'),
stored AS (SELECT ts, d, dv, gid, os, osa, osv, p, sv, a FROM handshakes WHERE ts >= '2020-09-01')
SELECT ts::DATE AS usage_date,
       count(*) FILTER (WHERE fate <> 'extra') AS source_rows,
       count(*) FILTER (WHERE fate <> 'missing') AS warehouse_rows,
       count(*) FILTER (WHERE fate = 'matched') AS matched_rows,
       count(*) FILTER (WHERE fate = 'missing') AS missing_rows,
       count(*) FILTER (WHERE fate = 'extra') AS extra_rows,
       count(DISTINCT gid) FILTER (WHERE fate <> 'matched') AS affected_projects
FROM (SELECT 'matched' AS fate, * FROM (FROM sent INTERSECT ALL FROM stored)
      UNION ALL SELECT 'missing', * FROM (FROM sent EXCEPT ALL FROM stored)
      UNION ALL SELECT 'extra', * FROM (FROM stored EXCEPT ALL FROM sent))
GROUP BY ALL
