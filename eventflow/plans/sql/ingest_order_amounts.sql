-- Day, instant (local time at UTC+8) and amount of every order line with a
-- two-place decimal amount in field 1 and a real local date-time in field 6.
WITH split AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM order_amount_log),
trimmed AS (
  SELECT file_name, line_no, len(f) AS n,
         [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS g
  FROM split),
typed AS (
  SELECT file_name, line_no, n,
         CASE WHEN regexp_full_match(g[2], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(g[2] AS DECIMAL(18, 2)) END AS amount,
         CASE WHEN regexp_full_match(g[7], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(g[7], '%Y-%m-%d %H:%M:%S') END AS local_time
  FROM trimmed)
SELECT file_name, line_no, CAST(local_time AS DATE) AS day, local_time - INTERVAL 8 HOUR AS ts, amount
FROM typed
WHERE n >= 7 AND amount IS NOT NULL AND local_time IS NOT NULL
