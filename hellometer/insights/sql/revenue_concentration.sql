SELECT month, org_id, revenue, row_number() OVER so_far AS rank,
       (sum(revenue) OVER so_far)::DOUBLE / (sum(revenue) OVER whole)::DOUBLE AS cumulative_share,
       sum(revenue) OVER so_far - revenue < 0.8 * sum(revenue) OVER whole AS core
FROM org_revenue
WINDOW whole AS (PARTITION BY month), so_far AS (PARTITION BY month ORDER BY revenue DESC, org_id)
