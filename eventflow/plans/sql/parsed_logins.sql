-- Login outcomes of every shipped row with four comma fields and integer
-- user and epoch-second time, with the line text.
WITH split AS (
  SELECT received_at, host, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM login_log),
trimmed AS (
  SELECT received_at, host, line, len(f) AS n,
         [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS g
  FROM split),
typed AS (
  SELECT received_at, host, line, n,
         CASE WHEN regexp_full_match(g[1], '[+-]?[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS user_id,
         g[2] AS ip, g[3] AS outcome,
         CASE WHEN regexp_full_match(g[4], '[+-]?[0-9]+') THEN TRY_CAST(g[4] AS BIGINT) END AS secs
  FROM trimmed)
SELECT timezone('UTC', received_at) AS received_at, host, line, user_id, ip, outcome,
       make_timestamp(secs * 1000000) AS ts
FROM typed
WHERE n >= 4 AND user_id IS NOT NULL AND secs IS NOT NULL
