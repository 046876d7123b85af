WITH lake AS (
    SELECT batch_id, ts, gid, sv, d, dv, os, osa, osv, a, p FROM batch_entries
    UNION ALL
    SELECT batch_id, rt, doc ->> '$.gid."$oid"', doc ->> '$.mv', entry ->> '$.raw.driver.name',
           entry ->> '$.raw.driver.version', entry ->> '$.raw.os.name', entry ->> '$.raw.os.architecture',
           entry ->> '$.raw.os.version', entry ->> '$.raw.application.name', entry ->> '$.raw.platform'
    FROM (SELECT *, unnest(json_extract(doc, '$.entries[*]')) AS entry FROM checked_lines WHERE status = 'ok')
),
configurations AS (
    SELECT month, family, d, dv, gid, os, osa, osv, p, sv, max(ts) AS ts, count(*) AS handshakes
    FROM (SELECT *, date_trunc('month', ts)::DATE AS month FROM lake) JOIN families USING (d)
    WHERE regexp_full_match(batch_id, '[0-9a-fA-F]{24}')
      AND make_timestamp(try_cast('0x' || batch_id[:8] AS BIGINT) * 1000000)::DATE
          BETWEEN month AND month + INTERVAL 1 MONTH
      AND NOT EXISTS (FROM app_rules WHERE rule_set = 'monthly_vendor'
                      AND CASE match_kind WHEN 'equals' THEN a = match_text
                                          WHEN 'contains' THEN contains(a, match_text)
                                          WHEN 'prefix' THEN starts_with(a, match_text)
                                          WHEN 'lower_prefix' THEN starts_with(lower(a), match_text) END)
    GROUP BY ALL
)
SELECT year(month)::INT AS y, month(month)::INT AS m, family AS d, count(DISTINCT lower(gid)) AS gid_count,
       min(ts) AS ts, count(*) AS usage_rows, sum(handshakes)::BIGINT AS handshakes
FROM configurations
WHERE month BETWEEN '2020-08-01' AND '2020-10-01'
  AND month NOT IN (SELECT month FROM configurations WHERE NOT regexp_full_match(gid, '[0-9a-fA-F]{24}'))
GROUP BY month, family
