SELECT month, tool, nullif(regexp_extract(a, '[0-9]+\.[0-9]+'), '') AS release, count(DISTINCT gid) AS projects,
       count(DISTINCT gid) / min(total) AS share
FROM tool_uses JOIN (SELECT month, tool, count(DISTINCT gid) AS total FROM tool_uses GROUP BY ALL) USING (month, tool)
WHERE gid IS NOT NULL GROUP BY 1, 2, 3
