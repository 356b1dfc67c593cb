"""Login job: warnings for consecutive failed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import ingest, logins
from eventflow.plans.ingestion import parsed_logins


def consecutive_login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A warning per pair of neighbouring fails of a user less than 3 s apart."""
    parsed = parsed_logins(spark, tables_dir)
    events = ingest.accepted(parsed, [*ingest.LOGIN_COLUMNS, "raw"])
    return logins.consecutive_failures(events)
