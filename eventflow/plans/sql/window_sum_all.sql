-- Total and row count of all keyed values per 2 s tumbling window of arrival.
SELECT make_timestamp((epoch_us(arrived_at) // 2000000 + 1) * 2000000) AS window_end,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS rows
FROM keyed_values GROUP BY 1
