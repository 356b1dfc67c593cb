-- One row per comma-separated token of every message.
SELECT kafka_partition, kafka_offset, pos, token FROM {{word_tokens}} AS t
