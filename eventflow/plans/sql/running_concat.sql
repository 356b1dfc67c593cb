-- 'Contains_' and the key's non-null values so far joined by ' _ '.
SELECT seq, key,
       'Contains_' || coalesce(array_to_string(list(CAST(value AS VARCHAR)) OVER (PARTITION BY key ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), ' _ '), '') AS contents
FROM keyed_values
