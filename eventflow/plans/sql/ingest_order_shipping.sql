-- Order id, order date text and address of every untrimmed shipping line;
-- an empty line gives an all-null record.
WITH split AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM order_ship_lines),
typed AS (
  SELECT file_name, line_no, line, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
         f[2] AS order_date, f[3] AS address
  FROM split)
SELECT file_name, line_no,
       CASE WHEN line <> '' THEN order_id END AS order_id,
       CASE WHEN line <> '' THEN order_date END AS order_date,
       CASE WHEN line <> '' THEN address END AS address
FROM typed
WHERE line = '' OR (n >= 3 AND order_id IS NOT NULL)
