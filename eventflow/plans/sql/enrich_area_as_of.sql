-- Each accepted message with the snapshot current at its arrival and the
-- area of its country in that snapshot.
WITH snaps AS (SELECT DISTINCT timezone('UTC', snapshot_at) AS snapshot_at FROM area_lookup),
msgs AS (
  SELECT m.kafka_partition, m.kafka_offset, timezone('UTC', m.kafka_ts) AS kafka_ts, m.country_code,
         (SELECT max(s.snapshot_at) FROM snaps AS s WHERE s.snapshot_at <= timezone('UTC', m.kafka_ts)) AS snapshot_at
  FROM {{parsed_messages}} AS m)
SELECT m.kafka_partition, m.kafka_offset, m.kafka_ts, m.snapshot_at, m.country_code, d.area
FROM msgs AS m LEFT JOIN {{invert_dimension}} AS d
  ON d.snapshot_at = m.snapshot_at AND d.country = m.country_code
