WITH listed AS (SELECT d, usage_date, ts FROM handshakes JOIN families USING (d) WHERE ts < '2020-11-18'),
days AS (
    SELECT d, unnest(generate_series(min(usage_date), DATE '2020-11-17', INTERVAL 1 DAY))::DATE AS usage_date
    FROM listed GROUP BY d
)
SELECT d, usage_date, handshakes, avg(handshakes) OVER before AS baseline,
       stddev_samp(handshakes) OVER before AS spread,
       CASE WHEN handshakes > baseline + 3 * spread + 1e-9 THEN 'surge'
            WHEN baseline >= 10 AND handshakes < baseline / 4 THEN 'drop' ELSE 'normal' END AS flag
FROM (SELECT d, usage_date, count(ts) AS handshakes FROM days LEFT JOIN listed USING (d, usage_date) GROUP BY ALL)
WINDOW before AS (PARTITION BY d ORDER BY usage_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER before = 28
