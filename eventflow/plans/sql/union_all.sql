-- Both message tables merged, duplicates kept.
SELECT topic, kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, value FROM score_messages
UNION ALL
SELECT topic, kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, value FROM word_lines
