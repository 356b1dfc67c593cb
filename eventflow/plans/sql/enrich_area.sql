-- Each accepted message with the area of its exact country code in the latest snapshot.
WITH latest AS (
  SELECT country, area FROM {{invert_dimension}} AS d
  WHERE snapshot_at = (SELECT max(timezone('UTC', snapshot_at)) FROM area_lookup))
SELECT m.kafka_partition, m.kafka_offset, m.country_code, l.area
FROM {{parsed_messages}} AS m LEFT JOIN latest AS l ON m.country_code = l.country
