SELECT batch_id, ts, gid, sv, entry_no, d, dv, os, osa, osv, a, p, audience = 'internal' AS internal
FROM daily_entries
