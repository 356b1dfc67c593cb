"""Running a job for real: its result and its rejected records as tables.

``run_*`` functions write a job's result to ``<output_dir>/result`` and the
records its ingestion rejected to ``<output_dir>/rejected`` (raw text,
source, location and reason), replacing earlier runs. A bad record never
stops the job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from eventflow.operators import ingest
from eventflow.plans import ingestion, logins, revenue, traffic, visitors, words
from eventflow.sinks.tables import replace_table


def _publish(result, rejected, output_dir: str) -> None:
    replace_table(result, f"{output_dir}/result")
    if rejected is not None:
        replace_table(rejected, f"{output_dir}/rejected")


def run_page_views(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Hourly page views and the rejected behaviour lines."""
    _publish(visitors.page_views_hourly(spark, tables_dir),
             ingest.rejected(ingestion.parsed_user_behavior(spark, tables_dir), "behavior_log",
                             ingest.file_locator()), output_dir)


def run_unique_visitors(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Hourly exact visitors and the rejected behaviour lines."""
    _publish(visitors.unique_visitors_hourly(spark, tables_dir),
             ingest.rejected(ingestion.parsed_user_behavior(spark, tables_dir), "behavior_log",
                             ingest.file_locator()), output_dir)


def run_top_pages(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Top pages per sliding window and the rejected access-log lines."""
    _publish(traffic.top_pages(spark, tables_dir),
             ingest.rejected(ingestion.parsed_access_log(spark, tables_dir), "access_log",
                             ingest.file_locator()), output_dir)


def run_running_daily_total(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Running revenue per UTC+8 day and the rejected order lines."""
    _publish(revenue.running_daily_total(spark, tables_dir),
             ingest.rejected(ingestion.parsed_order_amounts(spark, tables_dir), "order_amount_log",
                             ingest.file_locator()), output_dir)


def run_login_warnings(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Consecutive-failure warnings and the rejected login rows."""
    _publish(logins.consecutive_login_failures(spark, tables_dir),
             ingest.rejected(ingestion.parsed_logins(spark, tables_dir), "login_log",
                             ingest.login_locator()), output_dir)


def run_word_count(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """Word counts published as a table."""
    _publish(words.word_count(spark, tables_dir), None, output_dir)


def run_quarantine(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """All rejected records of all ingestion jobs, as one table."""
    replace_table(ingestion.quarantine_bad_lines(spark, tables_dir), f"{output_dir}/quarantine")
