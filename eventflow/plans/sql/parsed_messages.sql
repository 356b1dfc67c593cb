-- Score messages that are JSON objects whose data is an array of objects,
-- with dt and countryCode as text.
WITH checked AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN json_valid(value) THEN json_type(value) END AS doc_type,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN json_type(value, '$.data') END AS data_type
  FROM score_messages)
SELECT kafka_partition, kafka_offset, kafka_ts, value,
       json_extract_string(value, '$.dt') AS dt,
       json_extract_string(value, '$.countryCode') AS country_code,
       CAST(json_extract(value, '$.data') AS JSON[]) AS elements
FROM checked
WHERE doc_type = 'OBJECT' AND data_type = 'ARRAY'
  AND coalesce(list_bool_and([json_type(e) = 'OBJECT' FOR e IN CAST(json_extract(value, '$.data') AS JSON[])]), true)
