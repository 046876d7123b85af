SELECT gid, window_start, sum(len(entries))::BIGINT AS handshakes, count(*) AS batches
FROM (SELECT gid, entries,
             time_bucket(INTERVAL 5 MINUTE, make_timestamp(epoch_us(rt))) - to_minutes(unnest([0, 5]))
                 AS window_start
      FROM handshakes_nested WHERE rt IS NOT NULL AND gid IS NOT NULL)
GROUP BY ALL HAVING sum(len(entries)) >= 50
