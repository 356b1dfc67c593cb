-- keyed_values with every column renamed with a '_temp' suffix.
SELECT seq AS seq_temp, key AS key_temp, value AS value_temp, timezone('UTC', arrived_at) AS arrived_at_temp
FROM keyed_values
