-- Every message value as one archived line in the folder of its UTC hour.
SELECT strftime(timezone('UTC', kafka_ts), '%Y-%m-%d--%H') AS bucket, value AS line FROM word_lines
