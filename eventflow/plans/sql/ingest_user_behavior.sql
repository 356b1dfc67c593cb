-- Typed rows of every user-behaviour line that has six comma fields with
-- integer user, item, category and epoch-second time.
WITH split AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM behavior_log),
trimmed AS (
  SELECT file_name, line_no, len(f) AS n,
         [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS g
  FROM split),
typed AS (
  SELECT file_name, line_no, n,
         CASE WHEN regexp_full_match(g[1], '[+-]?[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(g[2], '[+-]?[0-9]+') THEN TRY_CAST(g[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(g[3], '[+-]?[0-9]+') THEN TRY_CAST(g[3] AS BIGINT) END AS category_id,
         g[4] AS behavior,
         CASE WHEN regexp_full_match(g[5], '[+-]?[0-9]+') THEN TRY_CAST(g[5] AS BIGINT) END AS secs,
         g[6] AS session_id
  FROM trimmed)
SELECT file_name, line_no, user_id, item_id, category_id, behavior,
       make_timestamp(secs * 1000000) AS ts, session_id
FROM typed
WHERE n >= 6 AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND secs IS NOT NULL
