-- Hits per URL in 10 s windows sliding by 5 s: each hit counts in the two
-- windows ending at the next two multiples of 5 s after its pane start.
WITH hits AS {{ingest_access_log}},
ends AS (
  SELECT url, (epoch_us(ts) // 5000000 + 1 + i) * 5000000 AS end_us
  FROM hits, range(2) AS r(i))
SELECT make_timestamp(end_us) AS window_end, url, count(*) AS views
FROM ends GROUP BY end_us, url
