-- Every token mapped to 'kafka_' plus the token.
SELECT kafka_partition, kafka_offset, pos, 'kafka_' || token AS value FROM {{word_tokens}} AS t
