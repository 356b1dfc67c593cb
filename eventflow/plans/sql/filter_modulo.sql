-- Keyed values whose value is even.
SELECT seq, key, value, timezone('UTC', arrived_at) AS arrived_at FROM keyed_values WHERE value % 2 = 0
