-- Each key's running sum of non-null values in seq order.
SELECT seq, key, CAST(coalesce(sum(value) OVER (PARTITION BY key ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_sum
FROM keyed_values
