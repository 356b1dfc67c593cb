-- Tab-separated tokens of every message, with their position.
WITH split AS (
  SELECT kafka_partition, kafka_offset, kafka_ts,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS t
  FROM word_lines)
SELECT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts,
       CAST(i - 1 AS INTEGER) AS pos, t[i] AS token
FROM split, range(1, len(t) + 1) AS r(i)
