-- Every token occurrence with its word's count so far.
SELECT kafka_partition, kafka_offset, pos, token AS word,
       row_number() OVER (PARTITION BY token ORDER BY kafka_ts, kafka_partition, kafka_offset, pos) AS count
FROM {{word_tokens}} AS t
