SELECT make_timestamp(epoch_us(rt))::DATE AS usage_date, count(*) AS batches,
       count(*) FILTER (WHERE resent) AS resent_batches, sum(size)::BIGINT AS handshakes,
       sum(if(resent, size, 0))::BIGINT AS resent_handshakes,
       count(DISTINCT gid) FILTER (WHERE resent) AS affected_projects
FROM (SELECT rt, gid, coalesce(len(entries), 0) AS size,
             row_number() OVER (PARTITION BY rt, gid, mv, entries ORDER BY batch_id) > 1 AS resent
      FROM handshakes_nested WHERE rt IS NOT NULL)
GROUP BY 1
