SELECT DISTINCT org_id, month, gid, paid IS NOT NULL AS paid
FROM handshakes JOIN links USING (gid) LEFT JOIN paid_months USING (org_id, month) WHERE ts IS NOT NULL
