-- Items with the date and address of their order's latest shipping line.
WITH ship AS (
  SELECT order_id, arg_max(order_date, (file_name, line_no)) AS order_date,
         arg_max(address, (file_name, line_no)) AS address
  FROM {{ingest_order_shipping}} AS s WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT i.file_name, i.line_no, i.order_id, i.product_name, i.price, s.order_date, s.address
FROM {{ingest_order_items}} AS i LEFT JOIN ship AS s USING (order_id)
WHERE i.order_id IS NOT NULL
