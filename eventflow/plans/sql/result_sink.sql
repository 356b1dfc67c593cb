-- The three most viewed URLs of every 10 s window sliding by 5 s; ties by URL.
SELECT window_end, url, views,
       row_number() OVER (PARTITION BY window_end ORDER BY views DESC, url) AS rnk
FROM {{url_views_sliding}} AS v
QUALIFY rnk <= 3
