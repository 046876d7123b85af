WITH RECURSIVE rare AS (
    SELECT a, org_id
    FROM handshakes JOIN links USING (gid) ANTI JOIN daily_vendor USING (a) ANTI JOIN monthly_vendor USING (a)
    WHERE a <> '' GROUP BY a, org_id
    QUALIFY count(*) OVER (PARTITION BY a) BETWEEN 2 AND 5
),
reach AS (
    SELECT org_id, org_id AS member FROM links
    UNION
    SELECT reach.org_id, other.org_id
    FROM reach JOIN rare own ON member = own.org_id JOIN rare other ON own.a = other.a
)
SELECT org_id, min(member) AS customer_id, count(*) AS group_size FROM reach GROUP BY org_id
