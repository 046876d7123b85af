SELECT *,
       (SELECT arg_max(driver_name, length(driver_name)) FROM driver_catalog
        WHERE starts_with(d, driver_name || '|')) AS wraps,
       -- The distance function counts bytes, so every other character is first made one byte long.
       (SELECT first(driver_name ORDER BY edits, driver_name)
        FROM (SELECT driver_name,
                     levenshtein(regexp_replace(lower(d), '[^\x00-\x7f]', '?', 'g'), lower(driver_name)) AS edits
              FROM driver_catalog)
        WHERE edits <= 3) AS nearest
FROM (SELECT d, count(*) AS handshakes, count(DISTINCT gid) AS projects, min(ts) AS first_ts, max(ts) AS last_ts
      FROM handshakes ANTI JOIN families USING (d) WHERE d IS NOT NULL GROUP BY d)
