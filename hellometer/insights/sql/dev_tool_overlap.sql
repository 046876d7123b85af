SELECT month, compass, vscode, new_shell, count(*) AS organisations
FROM (
    SELECT month, org_id, count(*) FILTER (WHERE rule_set = 'compass') > 0 AS compass,
           count(*) FILTER (WHERE rule_set = 'vscode') > 0 AS vscode,
           count(*) FILTER (WHERE rule_set = 'new_shell') > 0 AS new_shell
    FROM handshakes JOIN links USING (gid) LEFT JOIN matched USING (a) WHERE ts IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
