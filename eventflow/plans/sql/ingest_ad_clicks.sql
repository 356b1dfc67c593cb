-- Typed clicks of every click line with five comma fields and integer
-- user, ad and epoch-second time.
WITH split AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM ad_click_log),
trimmed AS (
  SELECT file_name, line_no, len(f) AS n,
         [regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR x IN f] AS g
  FROM split),
typed AS (
  SELECT file_name, line_no, n,
         CASE WHEN regexp_full_match(g[1], '[+-]?[0-9]+') THEN TRY_CAST(g[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(g[2], '[+-]?[0-9]+') THEN TRY_CAST(g[2] AS BIGINT) END AS ad_id,
         g[3] AS province, g[4] AS city,
         CASE WHEN regexp_full_match(g[5], '[+-]?[0-9]+') THEN TRY_CAST(g[5] AS BIGINT) END AS secs
  FROM trimmed)
SELECT file_name, line_no, user_id, ad_id, province, city, make_timestamp(secs * 1000000) AS ts
FROM typed
WHERE n >= 5 AND user_id IS NOT NULL AND ad_id IS NOT NULL AND secs IS NOT NULL
