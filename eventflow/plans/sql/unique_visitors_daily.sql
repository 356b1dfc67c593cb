-- Distinct visiting users per UTC day, labelled by the following midnight.
SELECT make_timestamp((epoch_us(ts) // 86400000000 + 1) * 86400000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM {{filter_behavior}} AS v GROUP BY 1
