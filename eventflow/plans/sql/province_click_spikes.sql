-- Unbroken runs of windows with more than five times the median clicks of the past 24 hours.
WITH w AS MATERIALIZED (SELECT * FROM {{ad_clicks_by_province}} AS c),
begun AS (SELECT province, min(window_end) + INTERVAL 24 HOUR AS since FROM w GROUP BY 1),
busy AS (SELECT w.* FROM w JOIN begun USING (province) WHERE clicks > 5 AND window_end >= since),
past AS (
  SELECT b.province, b.window_end, any_value(b.clicks) AS clicks, median(coalesce(w.clicks, 0)) AS middle
  FROM (SELECT *, unnest(range(1, 25)) AS k FROM busy) AS b
  LEFT JOIN w ON w.province = b.province AND w.window_end = b.window_end - k * INTERVAL 1 HOUR GROUP BY 1, 2),
high AS (SELECT *, greatest(middle, 1)::DOUBLE AS baseline FROM past WHERE clicks > 5 * greatest(middle, 1)),
runs AS (SELECT *, window_end - row_number() OVER (PARTITION BY province ORDER BY window_end) * INTERVAL 5 SECOND AS run FROM high)
SELECT province, min(window_end) AS spike_start, max(window_end) AS spike_end, max(clicks)::BIGINT AS peak_clicks,
       arg_min(baseline, window_end) AS baseline
FROM runs GROUP BY province, run
