-- Page views (exactly P), exact visitors and visitor slots per UTC hour.
SELECT window_end, count(*) FILTER (WHERE behavior = 'P') AS page_views,
       count(DISTINCT user_id) AS unique_visitors, count(DISTINCT slot) AS visitor_slots
FROM {{visitor_slots}} AS s GROUP BY 1
