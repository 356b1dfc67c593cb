-- Mean of each complete run of three non-null values per key.
WITH numbered AS (
  SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq) AS pos
  FROM keyed_values WHERE value IS NOT NULL)
SELECT key, CAST((pos - 1) // 3 + 1 AS BIGINT) AS run_no, max(seq) AS last_seq, avg(value) AS avg
FROM numbered GROUP BY key, (pos - 1) // 3 + 1 HAVING count(*) = 3
