-- Sessions per day that viewed, then used the cart, then bought.
WITH r AS MATERIALIZED (SELECT * FROM {{session_rows}} AS s),
started AS (SELECT session_id, min(ts) AS start, min(ts) FILTER (code = 'p') AS view FROM r GROUP BY 1),
carted AS (SELECT session_id, min(ts) AS cart FROM r JOIN started USING (session_id) WHERE code = 'c' AND ts >= view GROUP BY 1),
bought AS (SELECT session_id, min(ts) AS buy FROM r JOIN carted USING (session_id) WHERE code = 'b' AND ts >= cart GROUP BY 1)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(view) AS viewed, count(cart) AS carted, count(buy) AS bought
FROM started LEFT JOIN carted USING (session_id) LEFT JOIN bought USING (session_id) GROUP BY 1
