-- Numbers and texts merged into one tagged stream.
SELECT 'number' AS side, CAST(seq AS VARCHAR) AS source_id, value AS number, CAST(NULL AS VARCHAR) AS text
FROM keyed_values
UNION ALL
SELECT 'text', CAST(kafka_partition AS VARCHAR) || ':' || CAST(kafka_offset AS VARCHAR), NULL, value
FROM word_lines
