SELECT ts, gid, sv, d, dv, os, osa, osv, a, p, processed_date
FROM customer_handshakes WHERE month = '2020-10-01' AND timely
