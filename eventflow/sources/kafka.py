"""Message topics: decoding records read from Kafka and encoding records to write.

Spark's Kafka source yields ``key, value`` as binary plus ``topic,
partition, offset, timestamp``. :func:`decode_records` turns such a
DataFrame (batch or stream) into the text-message shape the jobs use;
:func:`encode_records` does the reverse for the sink. :func:`read_topic`
and :func:`write_topic` wire them to the ``kafka`` format, which needs the
``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def decode_records(records: DataFrame) -> DataFrame:
    """``topic, kafka_partition, kafka_offset, kafka_ts, value`` with the value as UTF-8 text."""
    return records.select(
        "topic",
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.decode(F.col("value"), "UTF-8").alias("value"),
    )


def encode_records(rows: DataFrame, value_col: str = "value") -> DataFrame:
    """Keyless records: ``key`` null, ``value`` the UTF-8 bytes of the text column."""
    return rows.select(F.lit(None).cast("binary").alias("key"),
                       F.encode(F.col(value_col), "UTF-8").alias("value"))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest") -> DataFrame:
    """Read a topic from its earliest offsets (unless a checkpoint says otherwise)."""
    reader = spark.readStream if streaming else spark.read
    records = (reader.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribe", topic)
               .option("startingOffsets", starting_offsets)
               .load())
    return decode_records(records)


def write_topic(rows: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                value_col: str = "value") -> DataStreamWriter:
    """A stream writer of keyless records to ``topic`` (at-least-once delivery)."""
    return (encode_records(rows, value_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint))


def topic_writer(bootstrap_servers: str) -> Callable[[DataFrame, str, int], None]:
    """Writes batches of keyless records (``key, value``) to topics of these brokers."""
    def write(records: DataFrame, topic: str, batch_id: int) -> None:
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()

    return write


def write_topic_batch(rows: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "value") -> None:
    """Write one batch of rows to ``topic`` as keyless records (at-least-once)."""
    (encode_records(rows, value_col).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
