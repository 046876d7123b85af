WITH seen AS (
    SELECT run_date, audience, usage_date, d, dv, gid, os, osa, osv, p, sv, if(audience = 'internal', a, NULL) AS app,
           max(ts) AS new_ts, max(ts) FILTER (WHERE stored < run_before AND ts < run_before) AS old_ts
    FROM (SELECT *, if(regexp_full_match(batch_id, '[0-9a-fA-F]{24}'),
                       make_timestamp(try_cast('0x' || batch_id[:8] AS BIGINT) * 1000000), ts) AS stored
          FROM daily_entries)
    JOIN (VALUES (DATE '2020-11-04', NULL::DATE), ('2020-11-11', '2020-11-04'), ('2020-11-18', '2020-11-11'))
         runs (run_date, run_before) ON stored < run_date AND ts < run_date
    GROUP BY ALL
),
marks AS (
    SELECT run_date, max(usage_date) AS last_day FROM seen WHERE audience = 'external' AND old_ts NOT NULL GROUP BY ALL
)
SELECT run_date, audience, usage_date,
       count(*) FILTER (WHERE old_ts IS NULL) AS rows_added, count(*) FILTER (WHERE new_ts > old_ts) AS rows_updated,
       count(*) AS row_count,
       count(DISTINCT gid) - count(DISTINCT gid) FILTER (WHERE old_ts NOT NULL) AS projects_added,
       coalesce(usage_date <= last_day, false) AS behind_mark
FROM seen LEFT JOIN marks USING (run_date)
GROUP BY run_date, audience, usage_date, last_day HAVING rows_added + rows_updated > 0
