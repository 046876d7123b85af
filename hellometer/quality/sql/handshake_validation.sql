SELECT processed_date, verdict, count(*) AS handshakes,
       count(*) FILTER (WHERE verdict = 'ok' AND gid <> lower(gid)) AS ids_lowered
FROM (
    SELECT *, CASE WHEN ts IS NULL THEN 'no_time'
                   WHEN gid IS NULL THEN 'no_project'
                   WHEN NOT regexp_full_match(gid, '[0-9a-fA-F]{24}') THEN 'bad_project_id'
                   WHEN family IS NULL THEN 'unlisted_driver'
                   WHEN timely THEN 'ok' ELSE 'outside_arrival' END AS verdict
    FROM handshakes LEFT JOIN families USING (d)
)
GROUP BY ALL
