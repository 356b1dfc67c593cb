"""Page views and visitors per event-time window.

Exact visitor counts use Spark's distinct aggregation, which first groups
by window and user (collapsing a crawler's rows map-side) and then counts,
so no window's users are gathered in one place. The slot-based count keeps
the bitmap job's semantics: distinct hash slots of users, a lower bound
of exact visitors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions import utc_date, visitor_slot
from eventflow.operators.running import running_total, time_chunk
from eventflow.operators.windows import with_window_end
from eventflow.sinks.tables import materialize

HOUR = 3600
DAY = 86400
PAGE_VIEW = "P"


def filter_behavior(rows: DataFrame, code: str = PAGE_VIEW, ignore_case: bool = True) -> DataFrame:
    """Keep rows whose behaviour equals ``code``, ignoring case by default."""
    if ignore_case:
        return rows.where(F.lower(F.col("behavior")) == code.lower())
    return rows.where(F.col("behavior") == code)


def page_views(rows: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Page-view rows per tumbling window: ``window_end, views``."""
    return (with_window_end(filter_behavior(rows, ignore_case=False), "ts", seconds)
            .groupBy("window_end").agg(F.count(F.lit(1)).alias("views")))


def unique_visitors(visits: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Exact distinct users per tumbling window: ``window_end, uv``."""
    return (with_window_end(visits, "ts", seconds)
            .groupBy("window_end").agg(F.count_distinct("user_id").alias("uv")))


def approx_unique_visitors(visits: DataFrame, seconds: int = HOUR, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window: ``window_end, uv_estimate``.

    Memory per window is fixed by ``rsd`` (about 2**14 registers at 1%),
    and the sketch merge does not depend on row order or partitioning.
    """
    return (with_window_end(visits, "ts", seconds)
            .groupBy("window_end")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("uv_estimate")))


def unique_slots(visits: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Distinct visitor slots per window: ``window_end, uv``."""
    return (with_window_end(visits, "ts", seconds)
            .groupBy("window_end").agg(F.count_distinct(visitor_slot("user_id")).alias("uv")))


def running_unique_slots(visits: DataFrame, seconds: int = HOUR, chunk_seconds: int = 1) -> DataFrame:
    """After each visiting row, the distinct slots of its window so far.

    Order within a window is ``ts, file_name, line_no``. The first row of
    each window and slot is found by a ``min`` aggregate (combinable, so a
    crawler's many rows do not pile up), then marker rows for those firsts
    are merged with all rows and a chunked running count of markers gives
    each row's value. The visiting rows feed four branches, so they are
    written once and re-read rather than parsed four times.
    """
    rows = materialize(with_window_end(visits, "ts", seconds)
                       .select("window_end", "ts", "file_name", "line_no", visitor_slot("user_id").alias("slot")),
                       "visiting_rows")
    firsts = (rows.groupBy("window_end", "slot")
              .agg(F.min(F.struct("ts", "file_name", "line_no")).alias("f"))
              .select("window_end", F.col("f.ts").alias("ts"), F.col("f.file_name").alias("file_name"),
                      F.col("f.line_no").alias("line_no"), F.lit(1).alias("marker")))
    merged = rows.select("window_end", "ts", "file_name", "line_no", F.lit(0).alias("marker")) \
        .unionByName(firsts)
    counted = running_total(merged, ["window_end"],
                            ["ts", "file_name", "line_no", F.col("marker").desc()],
                            time_chunk("ts", chunk_seconds), F.col("marker").cast("bigint"), "uv_so_far")
    return (counted.where(F.col("marker") == 0)
            .select("file_name", "line_no", "window_end", F.col("uv_so_far").cast("bigint")))


def retention(visits: DataFrame) -> DataFrame:
    """Visitors by the UTC day they were first seen on and the days until they came back.

    ``cohort_day, days_later, cohort_size, visitors, retention``. A user's rows
    are reduced to one for each day before they meet.
    """
    days = visits.select("user_id", utc_date("ts").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (days.select(first.alias("cohort_day"), F.date_diff("day", first).alias("days_later"))
              .groupBy("cohort_day", "days_later").agg(F.count("*").alias("visitors")))
    # All of a cohort visit on its first day.
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return counts.select("cohort_day", "days_later", size.alias("cohort_size"), "visitors",
                         (F.col("visitors") / size).alias("retention"))


def hourly_summary(rows: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Per window: exact page views, exact visitors and visitor slots.

    Three combinable aggregations (per user, per slot, per window) instead
    of several distinct aggregates over the raw rows.
    """
    visits = with_window_end(filter_behavior(rows), "ts", seconds)
    per_user = (visits.groupBy("window_end", "user_id")
                .agg(F.sum((F.col("behavior") == PAGE_VIEW).cast("bigint")).alias("pv")))
    per_slot = (per_user.withColumn("slot", visitor_slot("user_id"))
                .groupBy("window_end", "slot")
                .agg(F.sum("pv").alias("pv"), F.count(F.lit(1)).alias("users")))
    return (per_slot.groupBy("window_end")
            .agg(F.sum("pv").cast("bigint").alias("page_views"),
                 F.sum("users").cast("bigint").alias("unique_visitors"),
                 F.count(F.lit(1)).alias("visitor_slots")))
