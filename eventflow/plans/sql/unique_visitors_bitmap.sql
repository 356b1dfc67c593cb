-- Distinct visitor slots per UTC hour.
SELECT window_end, count(DISTINCT slot) AS uv FROM {{visitor_slots}} AS s GROUP BY 1
