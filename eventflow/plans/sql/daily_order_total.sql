-- Exact revenue per UTC+8 day.
SELECT day, CAST(sum(amount) AS DECIMAL(18, 2)) AS total FROM {{ingest_order_amounts}} AS o GROUP BY day
