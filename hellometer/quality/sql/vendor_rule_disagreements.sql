SELECT a, rule_set, match_text, count(*) AS handshakes, count(DISTINCT gid) AS projects
FROM handshakes
JOIN (SELECT a, min(rule_set) AS rule_set, min(match_text) AS match_text FROM rules_met r
      WHERE r.rule_set IN ('daily_vendor', 'monthly_vendor')
      GROUP BY a HAVING count(DISTINCT r.rule_set) = 1) USING (a)
GROUP BY ALL
