WITH pairs AS (
    SELECT range::DATE AS month,
           coalesce(sum(revenue) FILTER (WHERE r.month = range), 0) AS now,
           coalesce(sum(revenue) FILTER (WHERE r.month = range - INTERVAL 1 MONTH), 0) AS before,
           bool_or(r.month < range) AS ever
    FROM range(DATE '2020-05-01', DATE '2020-11-01', INTERVAL 1 MONTH) LEFT JOIN org_revenue r ON r.month <= range
    GROUP BY range, org_id
)
SELECT month, sum(before)::DECIMAL(28, 2) AS opening,
       sum(if(ever, 0, now))::DECIMAL(28, 2) AS started,
       sum(if(ever AND before = 0, now, 0))::DECIMAL(28, 2) AS returned,
       sum(if(before > 0, greatest(now - before, 0), 0))::DECIMAL(28, 2) AS expansion,
       sum(if(now > 0, greatest(before - now, 0), 0))::DECIMAL(28, 2) AS contraction,
       sum(if(now = 0, before, 0))::DECIMAL(28, 2) AS churned,
       sum(now)::DECIMAL(28, 2) AS closing,
       count(*) FILTER (WHERE now = 0 AND before > 0) AS churned_orgs
FROM pairs GROUP BY month
