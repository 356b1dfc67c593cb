"""Access-log jobs: URL views in sliding windows and the top pages per window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import traffic
from eventflow.plans.ingestion import ingest_access_log
from eventflow.session import new_work_dir
from eventflow.sinks.tables import replace_table


def url_views_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per URL in 10 s windows sliding by 5 s."""
    return traffic.url_views_sliding(ingest_access_log(spark, tables_dir))


def top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most viewed URLs of every 10 s window sliding by 5 s."""
    return traffic.top_pages(url_views_sliding(spark, tables_dir))


def result_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top pages written to a Parquet table, replaced on rerun, and read back."""
    target = new_work_dir(spark, "top_pages")
    replace_table(top_pages(spark, tables_dir), target)
    return spark.read.parquet(target)
