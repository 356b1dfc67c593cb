"""Reading the landed input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Schemas of the landed raw tables, used for streaming reads (which need a
# schema up front) and to fix column types of batch reads.
FILE_LINES_SCHEMA = "file_name string, line_no bigint, line string"
LOGIN_LOG_SCHEMA = "received_at timestamp, host string, line string"
TOPIC_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
KEYED_VALUES_SCHEMA = "seq bigint, key bigint, value bigint, arrived_at timestamp"
AREA_LOOKUP_SCHEMA = "snapshot_at timestamp, area string, countries string"

TABLE_SCHEMAS = {
    "behavior_log": FILE_LINES_SCHEMA,
    "access_log": FILE_LINES_SCHEMA,
    "ad_click_log": FILE_LINES_SCHEMA,
    "order_amount_log": FILE_LINES_SCHEMA,
    "order_item_lines": FILE_LINES_SCHEMA,
    "order_ship_lines": FILE_LINES_SCHEMA,
    "session_log": FILE_LINES_SCHEMA,
    "payment_log": FILE_LINES_SCHEMA,
    "login_log": LOGIN_LOG_SCHEMA,
    "score_messages": TOPIC_SCHEMA,
    "word_lines": TOPIC_SCHEMA,
    "keyed_values": KEYED_VALUES_SCHEMA,
    "area_lookup": AREA_LOOKUP_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table (Parquet) by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder (or file) holding Parquet rows of a landed table."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
