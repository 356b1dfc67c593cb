-- Clicks that passed the daily cap, per province in 1 h windows sliding by 5 s.
WITH passed AS (
  SELECT c.province, c.ts
  FROM {{click_cap_filter}} AS f JOIN {{ingest_ad_clicks}} AS c USING (file_name, line_no)
  WHERE f.status = 'pass'),
ends AS (
  SELECT province, (epoch_us(ts) // 5000000 + 1 + i) * 5000000 AS end_us
  FROM passed, range(720) AS r(i))
SELECT make_timestamp(end_us) AS window_end, province, count(*) AS clicks
FROM ends GROUP BY end_us, province
