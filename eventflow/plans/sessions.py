"""Jobs over visits of several steps: the path of pages, and the way to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import ingest, sessions
from eventflow.plans.ingestion import parsed_visits


def visit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.accepted(parsed_visits(spark, tables_dir), ["session_id", "behavior", "item_id", "ts"])


def session_page_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page view of every session in order, with the time until the next one."""
    return sessions.page_paths(visit_rows(spark, tables_dir))


def session_purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per UTC day that viewed, then filled the cart, then bought."""
    return sessions.purchase_funnel(visit_rows(spark, tables_dir))
