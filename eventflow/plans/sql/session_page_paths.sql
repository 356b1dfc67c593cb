-- Page views of each session in order, each counted once, with the seconds to the next.
SELECT session_id, row_number() OVER w AS step, item_id, ts, (epoch(lead(ts) OVER w) - epoch(ts))::BIGINT AS dwell_seconds
FROM (SELECT DISTINCT session_id, ts, item_id FROM {{session_rows}} AS r WHERE code = 'p')
WINDOW w AS (PARTITION BY session_id ORDER BY ts, item_id)
