-- Item prices and payments of each order; payment lines of equal text count once.
WITH items AS (SELECT order_id, sum(price) AS items_total FROM {{ingest_order_items}} AS i WHERE order_id IS NOT NULL GROUP BY 1),
order_amount_log AS (SELECT * FROM payment_log),
lines AS (SELECT DISTINCT line, amount, regexp_replace(string_split(line, chr(9))[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id
          FROM {{ingest_order_amounts}} AS p JOIN payment_log USING (file_name, line_no)),
paid AS (SELECT TRY_CAST(id AS BIGINT) AS order_id, sum(amount) AS paid_total FROM lines
         WHERE regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL GROUP BY 1)
SELECT order_id, items_total::DECIMAL(18, 2) AS items_total, paid_total::DECIMAL(18, 2) AS paid_total,
       (coalesce(paid_total, 0) - coalesce(items_total, 0))::DECIMAL(18, 2) AS difference
FROM items FULL JOIN paid USING (order_id)
