SELECT replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS path,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                 WHEN 'DOUBLE' THEN 'number' ELSE lower(type) END AS json_type,
       count(*) AS occurrences, count(DISTINCT line_no) AS line_count, min(line_no) AS first_line_no
FROM checked_lines JOIN json_tree(doc) ON fullkey <> '$'
GROUP BY 1, 2
