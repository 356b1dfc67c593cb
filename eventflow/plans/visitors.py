"""Behaviour-log jobs: page views and visitors per hour (and day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import utc_date
from eventflow.operators import ingest, lateness, visitors
from eventflow.plans.ingestion import ingest_user_behavior, parsed_user_behavior
from eventflow.session import new_work_dir
from eventflow.sinks.tables import replace_table, upsert_rows


def filter_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed behaviour rows whose code is P in either case."""
    return visitors.filter_behavior(ingest_user_behavior(spark, tables_dir))


def page_views_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with behaviour exactly P per UTC hour."""
    return visitors.page_views(ingest_user_behavior(spark, tables_dir))


def unique_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visiting users per UTC hour."""
    return visitors.unique_visitors(filter_behavior(spark, tables_dir), visitors.HOUR)


def unique_visitors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct visiting users per UTC day."""
    return visitors.unique_visitors(filter_behavior(spark, tables_dir), visitors.DAY)


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen on a UTC day, how many come back on each later day."""
    return visitors.retention(filter_behavior(spark, tables_dir))


def approx_unique_visitors_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounded-memory estimate of distinct visitors per UTC hour."""
    return visitors.approx_unique_visitors(filter_behavior(spark, tables_dir), visitors.HOUR)


def running_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After every visiting row, the distinct visitor slots of its hour so far."""
    return visitors.running_unique_slots(filter_behavior(spark, tables_dir), visitors.HOUR)


def hourly_visitor_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page views, exact visitors and visitor slots side by side per hour."""
    return visitors.hourly_summary(ingest_user_behavior(spark, tables_dir), visitors.HOUR)


def store_window_counts(spark: SparkSession, counts: DataFrame, path: str) -> None:
    """Keep the latest count per ``window_end`` in a stored table.

    ``counts`` holds updates ``window_end, uv`` with an ``update_order``; the
    last update of each window replaces its stored row, other windows stay.
    The table is partitioned by the UTC day of the window.
    """
    latest = (counts.groupBy("window_end")
              .agg(F.max_by("uv", "update_order").alias("uv"))
              .withColumn("window_day", F.unix_date(utc_date("window_end"))))
    upsert_rows(spark, latest, path, ["window_end"], "window_day")


def read_window_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("window_end timestamp, uv bigint, window_day int").parquet(path) \
        .select("window_end", "uv")


def upsert_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-row slot counts applied as keyed updates to a stored table, read back."""
    path = new_work_dir(spark, "window_counts")
    updates = (running_unique_visitors(spark, tables_dir)
               .select("window_end", F.col("uv_so_far").alias("uv"), F.struct("uv_so_far").alias("update_order")))
    store_window_counts(spark, updates, path)
    return read_window_counts(spark, path)


def unique_visitors_bitmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitor slots per UTC hour, also kept current in a stored table."""
    counts = visitors.unique_slots(filter_behavior(spark, tables_dir), visitors.HOUR)
    path = new_work_dir(spark, "visitor_slots")
    store_window_counts(spark, counts.withColumn("update_order", F.lit(0)), path)
    return read_window_counts(spark, path)


def visits_with_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visiting rows with their UTC hour, and whether they came after a live stream had closed it."""
    rows = ingest.accepted(parsed_user_behavior(spark, tables_dir), ["file_name", "line_no", "user_id", "behavior", "ts"])
    return visitors.filter_behavior(lateness.with_lateness(rows, visitors.HOUR))


def run_visitors_with_late_rows(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Hourly visitors as a live stream counts them in ``result``, the rows it misses in ``late_rows``."""
    visits = visits_with_lateness(spark, tables_dir)
    replace_table(lateness.visitors_and_late_rows(visits), f"{output_dir}/result")
    replace_table(visits.where("late").select("file_name", "line_no", "user_id", "window_end"), f"{output_dir}/late_rows")
    replace_table(ingest.rejected(parsed_user_behavior(spark, tables_dir), "behavior_log", ingest.file_locator()),
                  f"{output_dir}/rejected")


def unique_visitors_hourly_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors per UTC hour with late rows reported apart; runs the job and reads its result."""
    output = new_work_dir(spark, "visitors_and_late_rows")
    run_visitors_with_late_rows(spark, tables_dir, output)
    return spark.read.schema("window_end timestamp, uv bigint, late_rows bigint, late_only_visitors bigint") \
        .parquet(f"{output}/result")
