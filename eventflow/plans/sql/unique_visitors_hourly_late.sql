-- Visitors per hour, rows behind the watermark (greatest earlier time less 10 s) apart.
WITH r AS (SELECT *, regexp_replace(file_name, '/?[^/]*$', '') AS folder FROM {{ingest_user_behavior}} AS b),
folders AS (SELECT folder, max(max(ts)) OVER (ORDER BY folder ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r GROUP BY 1),
marked AS (
  SELECT r.*, make_timestamp((epoch_us(ts) // 3600000000 + 1) * 3600000000) AS window_end,
         greatest(before, max(ts) OVER (PARTITION BY file_name ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
           - INTERVAL 10 SECOND AS watermark
  FROM r JOIN folders USING (folder)),
users AS (
  SELECT window_end, user_id, count(*) FILTER (window_end <= watermark) AS late, count(*) AS n
  FROM marked WHERE lower(behavior) = 'p' GROUP BY 1, 2)
SELECT window_end, count(*) FILTER (late < n) AS uv, sum(late)::BIGINT AS late_rows, count(*) FILTER (late = n) AS late_only_visitors
FROM users GROUP BY 1
