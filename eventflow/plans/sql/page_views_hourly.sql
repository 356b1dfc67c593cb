-- Rows with behaviour exactly P per UTC hour.
SELECT make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end, count(*) AS views
FROM {{ingest_user_behavior}} AS b WHERE behavior = 'P' GROUP BY 1
