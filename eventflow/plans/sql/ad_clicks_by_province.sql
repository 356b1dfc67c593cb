-- Clicks per province in 1 h windows sliding by 5 s (720 windows per click).
WITH ends AS (
  SELECT province, (epoch_us(ts) // 5000000 + 1 + i) * 5000000 AS end_us
  FROM {{ingest_ad_clicks}} AS c, range(720) AS r(i))
SELECT make_timestamp(end_us) AS window_end, province, count(*) AS clicks
FROM ends GROUP BY end_us, province
