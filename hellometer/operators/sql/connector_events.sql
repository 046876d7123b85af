SELECT ts, gid, sv, d, dv, os, osa, osv, a, p, processed_date, connector FROM connector_uses
