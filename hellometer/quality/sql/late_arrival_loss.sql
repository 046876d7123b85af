SELECT month, d,
       count(*) FILTER (WHERE timely) AS timely_rows,
       count(*) FILTER (WHERE processed_date > next_month::VARCHAR) AS late_rows,
       count(*) FILTER (WHERE processed_date < month::VARCHAR) AS early_rows,
       count(*) FILTER (WHERE processed_date IS NULL) AS undated_rows,
       count(DISTINCT gid) AS projects,
       count(DISTINCT gid) - count(DISTINCT gid) FILTER (WHERE timely) AS lost_projects,
       max(processed_date) AS last_arrival
FROM handshakes WHERE ts IS NOT NULL GROUP BY month, d
