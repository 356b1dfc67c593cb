-- Order id, product and price of every untrimmed item line; an empty line
-- gives an all-null item.
WITH split AS (
  SELECT file_name, line_no, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM order_item_lines),
typed AS (
  SELECT file_name, line_no, line, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS order_id,
         f[2] AS product_name,
         CASE WHEN regexp_full_match(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]{1,2})?')
              THEN TRY_CAST(regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(18, 2))
         END AS price
  FROM split)
SELECT file_name, line_no,
       CASE WHEN line <> '' THEN order_id END AS order_id,
       CASE WHEN line <> '' THEN product_name END AS product_name,
       CASE WHEN line <> '' THEN price END AS price
FROM typed
WHERE line = '' OR (n >= 3 AND order_id IS NOT NULL AND price IS NOT NULL)
