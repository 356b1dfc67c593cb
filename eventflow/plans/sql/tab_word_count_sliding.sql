-- Tab-token counts in 2 s windows sliding by 1 s of arrival time.
WITH ends AS (
  SELECT token, (epoch_us(kafka_ts) // 1000000 + 1 + i) * 1000000 AS end_us
  FROM {{tab_word_tokens}} AS t, range(2) AS r(i))
SELECT make_timestamp(end_us) AS window_end, token AS word, count(*) AS count FROM ends GROUP BY end_us, token
