-- Typed hits of every access-log line with at least seven space-separated
-- fields and a real dd/MM/yyyy:HH:mm:ss time in field 3.
WITH split AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS f
  FROM access_log),
trimmed AS (
  SELECT file_name, line_no, len(f) AS n,
         [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS g
  FROM split),
typed AS (
  SELECT file_name, line_no, n, g[1] AS ip, g[2] AS user_id,
         CASE WHEN regexp_full_match(g[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(g[4], '%d/%m/%Y:%H:%M:%S') END AS ts,
         g[6] AS method, g[7] AS url
  FROM trimmed)
SELECT file_name, line_no, ip, user_id, ts, method, url
FROM typed
WHERE n >= 7 AND ts IS NOT NULL
