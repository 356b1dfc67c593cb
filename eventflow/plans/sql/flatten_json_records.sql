-- One record per element of each accepted message's data array.
SELECT kafka_partition, kafka_offset, CAST(i - 1 AS INTEGER) AS element_index, dt,
       CAST(elements[i] AS VARCHAR) AS element
FROM {{parsed_messages}} AS m, range(1, len(elements) + 1) AS r(i)
