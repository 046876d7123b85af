SELECT month, d, field, count(*) AS handshakes, count(*) - count(value) AS null_rows,
       count(*) FILTER (WHERE replace(value, ' ', '') = '') AS blank_rows,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length
FROM (SELECT month, d, unnest(['gid', 'sv', 'dv', 'os', 'osa', 'osv', 'a', 'p']) AS field,
             unnest([gid, sv, dv, os, osa, osv, a, p]) AS value
      FROM handshakes)
GROUP BY ALL
