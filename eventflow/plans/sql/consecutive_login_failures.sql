-- Pairs of neighbouring events of a user that are both exactly 'fail', the
-- second less than 3 s after the first; exact repeats of a row count once.
WITH events AS (SELECT DISTINCT * FROM {{parsed_logins}} AS p),
ordered AS (
  SELECT user_id, outcome, ts,
         lag(outcome) OVER w AS prev_outcome, lag(ts) OVER w AS prev_ts
  FROM events WINDOW w AS (PARTITION BY user_id ORDER BY ts, received_at, line))
SELECT user_id, epoch(prev_ts)::BIGINT AS first_fail_time, epoch(ts)::BIGINT AS last_fail_time,
       'login fail!' AS message
FROM ordered
WHERE outcome = 'fail' AND prev_outcome = 'fail' AND ts - prev_ts < INTERVAL 3 SECOND
