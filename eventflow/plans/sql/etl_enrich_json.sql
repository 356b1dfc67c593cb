-- Elements stamped with the message dt and area; null-valued keys dropped.
WITH latest AS (
  SELECT country, area FROM {{invert_dimension}} AS d
  WHERE snapshot_at = (SELECT max(timezone('UTC', snapshot_at)) FROM area_lookup)),
elements AS (
  SELECT m.kafka_partition, m.kafka_offset, CAST(i - 1 AS INTEGER) AS element_index, m.dt, l.area,
         m.elements[i] AS element
  FROM {{parsed_messages}} AS m LEFT JOIN latest AS l ON m.country_code = l.country,
       range(1, len(m.elements) + 1) AS r(i))
SELECT kafka_partition, kafka_offset, element_index,
       CAST(json_merge_patch(json_merge_patch('{}', element), json_object('dt', dt, 'area', area)) AS VARCHAR) AS value
FROM elements
