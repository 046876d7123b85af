SELECT audience, usage_date,
       if(usage_date <= (SELECT max(usage_date) FROM daily_rows WHERE audience = 'external' AND ts < '2020-11-10'),
          'initial', 'catch_up') AS run,
       count(*) AS row_count, count(DISTINCT gid) AS projects, max(ts) AS last_ts
FROM daily_rows WHERE ts < '2020-11-18' GROUP BY audience, usage_date
