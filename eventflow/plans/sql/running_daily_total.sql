-- Each day's total so far at the end of every 5 s tick holding one of its orders.
WITH ticks AS (
  SELECT day, (epoch_us(ts) // 5000000 + 1) * 5000000 AS tick_us, sum(amount) AS amount
  FROM {{ingest_order_amounts}} AS o GROUP BY 1, 2)
SELECT day, make_timestamp(tick_us) AS tick_end,
       CAST(sum(amount) OVER (PARTITION BY day ORDER BY tick_us) AS DECIMAL(18, 2)) AS total
FROM ticks
