"""Rows that arrive behind the watermark, told apart as a live stream would.

Deliveries (folders) arrive one after the other, the files of one delivery side
by side, each in the order of its lines. The watermark of a row is the greatest
time among all rows that arrived before it, less a delay. It follows from the
data alone, so it is the same however a stream cuts the rows into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions import folder_of
from eventflow.operators.running import seq_chunk
from eventflow.operators.windows import with_window_end

DELAY_SECONDS = 10
BLOCK_LINES = 1 << 16


def with_watermark(rows: DataFrame, delay_seconds: int = DELAY_SECONDS, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``watermark`` to rows with ``file_name, line_no, ts``; null where no row came before.

    Files are cut into blocks of lines. The greatest time of each block goes
    into a small table, which gives every block what arrived before it.
    """
    rows = rows.withColumn("_block", seq_chunk("line_no", block_lines))
    blocks = (rows.groupBy("file_name", "_block").agg(F.max("ts").alias("_last"))
              .withColumn("_folder", folder_of("file_name")))
    earlier_folders = Window.orderBy("_folder").rowsBetween(Window.unboundedPreceding, -1)  # one row for each delivery
    folders = (blocks.groupBy("_folder").agg(F.max("_last").alias("_last"))
               .select("_folder", F.max("_last").over(earlier_folders).alias("_before_folder")))
    earlier_blocks = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.withColumn("_before_block", F.max("_last").over(earlier_blocks)).join(folders, "_folder")
              .select("file_name", "_block", F.greatest("_before_folder", "_before_block").alias("_before")))
    earlier_lines = (Window.partitionBy("file_name", "_block").orderBy("line_no")
                     .rangeBetween(Window.unboundedPreceding, -1))
    greatest = F.greatest("_before", F.max("ts").over(earlier_lines))
    return (rows.join(before, ["file_name", "_block"])
            .withColumn("watermark", greatest - F.make_dt_interval(secs=F.lit(delay_seconds)))
            .drop("_block", "_before"))


def with_lateness(rows: DataFrame, seconds: int, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Add ``window_end`` and ``late``: whether the row's window was closed when it arrived."""
    return (with_window_end(with_watermark(rows, delay_seconds), "ts", seconds)
            .withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False))).drop("watermark"))


def visitors_and_late_rows(visits: DataFrame) -> DataFrame:
    """Per window: visitors seen in time, late rows, and visitors of whom there are late rows only."""
    per_user = visits.groupBy("window_end", "user_id").agg(
        F.count_if("late").alias("_late"), F.bool_and("late").alias("_only_late"))
    return per_user.groupBy("window_end").agg(
        F.count_if(~F.col("_only_late")).alias("uv"), F.sum("_late").alias("late_rows"),
        F.count_if("_only_late").alias("late_only_visitors"))
