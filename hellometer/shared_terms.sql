-- Terms that the statements of all queries may use. Times are UTC, without a zone.
WITH
handshakes AS (
    SELECT make_timestamp(epoch_us(rt)) AS ts, gid__oid AS gid, mv AS sv,
           entries__raw__driver__name AS d, entries__raw__driver__version AS dv,
           entries__raw__os__name AS os, entries__raw__os__architecture AS osa,
           entries__raw__os__version AS osv, entries__raw__application__name AS a,
           entries__raw__platform AS p, processed_date,
           ts::DATE AS usage_date, date_trunc('week', ts)::DATE AS week, date_trunc('month', ts)::DATE AS month,
           (month + INTERVAL 1 MONTH)::DATE AS next_month,
           processed_date BETWEEN month::VARCHAR AND next_month::VARCHAR AS timely
    FROM handshakes_flat
),
batch_entries AS (
    SELECT batch_id, (position - 1)::INT AS entry_no, make_timestamp(epoch_us(rt)) AS ts, gid, mv AS sv,
           entry.raw.driver.name AS d, entry.raw.driver.version AS dv, entry.raw.os.name AS os,
           entry.raw.os.architecture AS osa, entry.raw.os.version AS osv,
           entry.raw.application.name AS a, entry.raw.platform AS p, ts::DATE AS usage_date
    FROM (SELECT * EXCLUDE (entries), unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
          FROM handshakes_nested)
),
checked_lines AS (
    SELECT line_no, doc, batch_id, rt,
           coalesce(problem, if(line_no = min(line_no) OVER (PARTITION BY batch_id, problem), 'ok', 'repeat'))
               AS status
    FROM (SELECT line_no, doc, doc ->> '$._id."$oid"' AS batch_id, doc ->> '$.rt."$date"' AS sent,
                 if(regexp_full_match(sent, '\d{4}-\d\d-\d\dT[0-9:.]+(Z|[+-][0-9:]+)'),
                    make_timestamp(epoch_us(try_cast(sent AS TIMESTAMPTZ))), NULL) AS rt,
                 CASE WHEN doc IS NULL THEN 'not_json' WHEN batch_id IS NULL THEN 'no_id'
                      WHEN sent IS NOT NULL AND rt IS NULL THEN 'bad_time' END AS problem
          FROM (SELECT line_no, if(json_valid(line) AND regexp_matches(line, '^\s*\{'), line, NULL) AS doc
                FROM handshake_dump))
),
rules_met AS (
    SELECT a, rule_set, match_text
    FROM (SELECT a FROM handshakes UNION SELECT a FROM batch_entries)
    JOIN app_rules ON CASE match_kind WHEN 'equals' THEN a = match_text
                                      WHEN 'contains' THEN contains(a, match_text)
                                      WHEN 'prefix' THEN starts_with(a, match_text)
                                      WHEN 'lower_prefix' THEN starts_with(lower(a), match_text) END
),
matched AS (SELECT DISTINCT a, rule_set FROM rules_met),
daily_vendor AS (SELECT a FROM matched WHERE rule_set = 'daily_vendor'),
monthly_vendor AS (SELECT a FROM matched WHERE rule_set = 'monthly_vendor'),
families AS (
    SELECT driver_name AS d,
           CASE WHEN d LIKE '%scala%' THEN 'scala' WHEN d LIKE '%kafka%' THEN 'kafka'
                WHEN d LIKE '%spark%' THEN 'spark' WHEN d LIKE '%java%' THEN 'java'
                WHEN d LIKE '%nodejs|Mongoose%' THEN 'nodejs | Mongoose'
                WHEN d LIKE '%nodejs%' THEN 'nodejs' ELSE d END AS family
    FROM driver_catalog
),
customer_handshakes AS (
    SELECT * FROM handshakes JOIN families USING (d) ANTI JOIN monthly_vendor USING (a) WHERE ts IS NOT NULL
),
activity AS (SELECT * FROM customer_handshakes WHERE gid IS NOT NULL),
versioned_activity AS (
    SELECT *, string_split(ltrim(found, 'v'), '.')::INT[] AS version
    FROM (SELECT *, nullif(regexp_extract(dv, '^v?(0|[1-9][0-9]{0,8})\.[0-9]{1,9}\.[0-9]{1,9}'), '') AS found
          FROM activity)
    WHERE found IS NOT NULL
),
connector_uses AS (
    SELECT connector, h.* FROM handshakes h JOIN driver_catalog ON d = driver_name WHERE connector <> 'none'
    UNION ALL
    SELECT 'bic', h.* FROM handshakes h JOIN matched USING (a) WHERE rule_set = 'bic'
),
tool_uses AS (
    SELECT rule_set AS tool, h.* FROM handshakes h JOIN matched USING (a)
    WHERE rule_set IN ('compass', 'vscode', 'new_shell')
),
daily_entries AS (
    SELECT e.*, if(a IN (SELECT a FROM daily_vendor), 'internal', 'external') AS audience
    FROM batch_entries e JOIN driver_catalog ON d = driver_name
    WHERE in_daily AND ts IS NOT NULL
),
daily_rows AS (
    SELECT audience, d, dv, gid, os, osa, osv, p, sv, if(audience = 'internal', a, NULL) AS a, usage_date,
           max(ts) AS ts, count(*) AS c
    FROM daily_entries GROUP BY ALL
),
monthly_rows AS (
    SELECT month, family, d, dv, gid, os, osa, osv, p, sv, max(ts) AS ts
    FROM customer_handshakes WHERE timely GROUP BY ALL
),
loadable_monthly_rows AS (
    SELECT * REPLACE (lower(gid) AS gid) FROM monthly_rows
    WHERE month NOT IN (SELECT month FROM monthly_rows WHERE NOT regexp_full_match(gid, '[0-9a-fA-F]{24}'))
),
platform_pieces AS (
    SELECT profile, d, p, style, string_split(p, '/') AS slash, string_split(p, '|') AS pipe,
           string_split(p, ',') AS comma, string_split(p, ' ') AS space,
           string_split_regex(p, '[/|]') AS either, '.?([a-zA-Z]+ )+' AS words
    FROM (SELECT d, p FROM handshakes UNION SELECT d, p FROM batch_entries)
    JOIN (SELECT 'daily' AS profile, driver_name AS d, daily_style AS style FROM driver_catalog
          UNION ALL SELECT 'monthly', driver_name, monthly_style FROM driver_catalog) USING (d)
    WHERE p IS NOT NULL AND style <> 'none'
),
parsed_platforms AS (
    SELECT profile, d, p,
           CASE style WHEN 'java' THEN slash[3]
                      WHEN 'python'
                      THEN replace(regexp_replace(pipe[1], '\.(final|candidate)\.[0-9]', '', 'g'), ' ', '')
                      WHEN 'node' THEN string_split(replace(p, 'Node.js v', ''), ',')[1]
                      WHEN 'ruby' THEN comma[if(p LIKE '%mongoid%', 2, 1)]
                      WHEN 'go' THEN replace(p, 'go', '')
                      WHEN 'perl' THEN replace(space[2], 'v', '') END AS lver,
           if(style = 'scala', either[3], NULL) AS lver_java,
           if(style = 'scala', either[5], NULL) AS lver_scala,
           CASE WHEN style = 'python' THEN replace(pipe[2], ' ', '')
                WHEN style = 'ruby' AND p LIKE '%mongoid%' THEN comma[1] END AS fr,
           if(style = 'csharp', rtrim(regexp_extract(p, words), ' '), NULL) AS fr_name,
           if(style = 'csharp', string_split(regexp_replace(p, words, '', 'g'), ' ')[1], NULL) AS fr_version,
           if(style IN ('java', 'scala'), slash[2], NULL) AS prov
    FROM platform_pieces
    WHERE CASE style WHEN 'java' THEN len(slash) > 2
                     WHEN 'scala' THEN len(slash) > 1 AND len(either) > 4
                     WHEN 'ruby' THEN len(comma) > 1 OR p NOT LIKE '%mongoid%'
                     WHEN 'perl' THEN len(space) > 1
                     WHEN 'csharp' THEN regexp_matches(p, words)
                     ELSE true END
),
parsed_daily AS (SELECT * EXCLUDE (profile) FROM parsed_platforms WHERE profile = 'daily'),
parsed_monthly AS (SELECT * EXCLUDE (profile) FROM parsed_platforms WHERE profile = 'monthly'),
customers AS (
    SELECT DISTINCT group_id.oid AS gid, group_org_id.oid AS org_id FROM projects
    WHERE NOT group_internal_flag AND group_id.oid IS NOT NULL
),
links AS (SELECT * FROM customers WHERE org_id IS NOT NULL),
charges AS (
    SELECT b.org_id.oid AS org_id, usage_date, date_trunc('month', usage_date)::DATE AS month,
           if(sku_name = 'NDS_ENTITLEMENTS', 'support', 'infrastructure') AS category,
           daily_net_revenue AS revenue
    FROM billing_daily b
    WHERE daily_net_revenue > 0 AND b.org_id.oid IS NOT NULL AND usage_date IS NOT NULL
),
org_revenue AS (SELECT org_id, month, sum(revenue)::DECIMAL(28, 2) AS revenue FROM charges GROUP BY ALL),
paid_months AS (
    SELECT DISTINCT org_id, month, true AS paid FROM charges WHERE usage_date >= last_day(month) - 29
),
weekly_report AS (
    SELECT connector, week::TIMESTAMP AS week, count(DISTINCT gid) AS groups_count,
           min(ts) AS min_ts, max(ts) AS max_ts
    FROM connector_uses WHERE ts IS NOT NULL GROUP BY ALL
),
new_vs_existing_report AS (
    SELECT connector, year(ts)::INT AS year, month(ts)::INT AS month,
           count(DISTINCT gid) FILTER (WHERE ts = first_use) AS new_projects,
           count(DISTINCT gid) - new_projects AS existing_projects,
           count(DISTINCT gid) AS count_projects, min(ts) AS ts
    FROM (SELECT connector, gid, ts, processed_date, min(ts) OVER (PARTITION BY connector, gid) AS first_use
          FROM connector_uses WHERE connector <> 'bic' AND gid IS NOT NULL)
    WHERE ts >= '2020-05-01' AND ts < '2020-11-01' AND processed_date BETWEEN '2020-05-01' AND '2020-11-01'
    GROUP BY 1, 2, 3
),
kafka_roles_report AS (
    SELECT d AS driver_name, year(ts)::INT AS year, month(ts)::INT AS month,
           count(DISTINCT gid) AS count_groups, min(ts) AS min_ts, max(ts) AS max_ts
    FROM connector_uses WHERE connector = 'kafka' AND ts >= '2020-06-01' AND processed_date >= '2020-06-01'
    GROUP BY 1, 2, 3
),
cluster_report AS (
    SELECT week, date_trunc('week', c.date)::TIMESTAMP AS date, ca_instance_size AS instance_size,
           count(DISTINCT cluster_id) FILTER (WHERE bi_connector) AS clusters_with_bi_connector
    FROM cluster_history c WHERE c.date >= '2020-09-21' GROUP BY 1, 2, 3
),
tool_report AS (
    SELECT tool, report_month, max(u.month)::TIMESTAMP AS month,
           count(DISTINCT o.org_id) FILTER (WHERE u.gid NOT NULL AND paid) AS num_paid_orgs_tool_usage,
           count(DISTINCT o.org_id) FILTER (WHERE u.gid NOT NULL AND paid IS NULL) AS num_free_orgs_tool_usage,
           count(DISTINCT o.org_id) FILTER (WHERE paid) AS num_paid_orgs_total,
           count(DISTINCT o.org_id) FILTER (WHERE paid IS NULL) AS num_free_orgs_total
    FROM (SELECT unnest(['compass', 'vscode', 'new_shell']) AS tool, range::DATE AS report_month
          FROM range(DATE '2020-04-01', DATE '2020-11-01', INTERVAL 1 MONTH))
    LEFT JOIN (SELECT DISTINCT month, gid, org_id FROM handshakes JOIN customers USING (gid) WHERE timely) o
           ON o.month = report_month
    LEFT JOIN (SELECT DISTINCT tool AS used, month, gid FROM tool_uses WHERE timely) u
           ON used = tool AND u.month = report_month AND u.gid = o.gid
    LEFT JOIN paid_months m ON m.org_id = o.org_id AND m.month = report_month
    GROUP BY 1, 2
)
