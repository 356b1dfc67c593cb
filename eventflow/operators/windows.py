"""Event-time windows: tumbling and sliding counts, and per-window top-n.

Windows are ``[start, end)``, aligned to the epoch (plus an optional
offset); windows without rows give no output row.

Sliding windows are counted two ways, picked by how many windows hold one
row (``size / slide``):

* few windows per row (10 s by 5 s): each row is expanded to its window
  ends and counted once, with map-side partial aggregation;
* many windows per row (1 h by 5 s is 720): rows are first counted per
  ``slide``-long pane, then each pane adds ``+count`` where its first window
  ends and ``-count`` after its last. A running sum of those changes, sorted
  per key and time block, gives every window's count, and each run of equal
  counts is expanded straight into output rows. Work after the first
  aggregation grows with the number of panes and output rows, never with
  720 times the input, and a hot key is split by time blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS, floor_to

# Up to this many windows per row, expanding rows is cheaper than panes.
EXPAND_LIMIT = 8


def with_window_end(df: DataFrame, ts_col: str, seconds: int, out: str = "window_end",
                    offset_seconds: int = 0) -> DataFrame:
    """Add the end of the tumbling window holding each row."""
    end = floor_to(ts_col, seconds, offset_seconds) + F.lit(seconds * MICROS)
    return df.withColumn(out, F.timestamp_micros(end))


def tumbling_count(df: DataFrame, ts_col: str, seconds: int, keys: Sequence[str] = (),
                   count_col: str = "count", offset_seconds: int = 0) -> DataFrame:
    """Rows per tumbling window (and keys)."""
    return (with_window_end(df, ts_col, seconds, offset_seconds=offset_seconds)
            .groupBy("window_end", *keys).agg(F.count(F.lit(1)).alias(count_col)))


def _check(size_seconds: int, slide_seconds: int) -> int:
    if size_seconds <= 0 or slide_seconds <= 0 or size_seconds % slide_seconds:
        raise ValueError("window size must be a positive multiple of the slide")
    return size_seconds // slide_seconds


def sliding_count(df: DataFrame, ts_col: str, size_seconds: int, slide_seconds: int,
                  keys: Sequence[str] = (), count_col: str = "count",
                  block_seconds: int | None = None) -> DataFrame:
    """Rows per sliding window ``[end - size, end)`` and keys.

    Returns ``window_end, *keys, count`` for every window holding a row.
    """
    per_row = _check(size_seconds, slide_seconds)
    if per_row <= EXPAND_LIMIT:
        return _sliding_by_expansion(df, ts_col, size_seconds, slide_seconds, keys, count_col)
    return _sliding_by_panes(df, ts_col, size_seconds, slide_seconds, keys, count_col, block_seconds)


def _sliding_by_expansion(df, ts_col, size_seconds, slide_seconds, keys, count_col):
    slide = slide_seconds * MICROS
    first_end = floor_to(ts_col, slide_seconds) + F.lit(slide)
    ends = F.sequence(first_end, first_end + F.lit(size_seconds * MICROS - slide), F.lit(slide))
    return (df.select(*keys, F.explode(ends).alias("_end"))
            .groupBy("_end", *keys).agg(F.count(F.lit(1)).alias(count_col))
            .select(F.timestamp_micros("_end").alias("window_end"), *keys, count_col))


def pane_counts(df: DataFrame, ts_col: str, slide_seconds: int, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per ``slide``-long pane: ``pane (epoch micros of its start), *keys, n``."""
    return (df.select(*keys, floor_to(ts_col, slide_seconds).alias("pane"))
            .groupBy("pane", *keys).agg(F.count(F.lit(1)).alias("n")))


def sliding_segments(panes: DataFrame, size_seconds: int, slide_seconds: int, keys: Sequence[str] = (),
                     count_col: str = "count", block_seconds: int | None = None, value_col: str = "n") -> DataFrame:
    """Stretches of neighbouring sliding windows with equal sums: ``*keys, first_end, next_end, count``.

    ``first_end`` is the end of the stretch's first window and ``next_end`` that
    of the first window after it, in epoch micros. ``panes`` holds ``pane``
    (epoch micros of the pane start), the keys and ``value_col``. Windows whose
    sum is zero are left out. A stretch never crosses the border of a block.
    """
    _check(size_seconds, slide_seconds)
    size = size_seconds * MICROS
    slide = slide_seconds * MICROS
    block_len = (block_seconds or max(size_seconds, 24 * size_seconds)) * MICROS
    if block_len % slide or block_len < size:
        raise ValueError("block must be a multiple of the slide and at least the window size")
    first_end = F.col("pane") + F.lit(slide)
    last_end = F.col("pane") + F.lit(size)
    blocks = F.sequence(floor_div(first_end, block_len), floor_div(last_end, block_len))
    in_block = panes.select(*keys, "pane", F.col(value_col).alias("_v"), F.explode(blocks).alias("_block"))
    block_start = F.col("_block") * F.lit(block_len)
    block_end = block_start + F.lit(block_len)
    rise_at = F.greatest(F.col("pane") + F.lit(slide), block_start)
    fall_at = F.col("pane") + F.lit(size + slide)
    changes = F.array(
        F.struct(rise_at.alias("e"), F.col("_v").alias("d")),
        F.when(fall_at < block_end, F.struct(fall_at.alias("e"), (-F.col("_v")).alias("d"))),
    )
    events = (in_block.select(*keys, "_block", F.explode(changes).alias("c"))
              .where(F.col("c").isNotNull())
              .select(*keys, "_block", F.col("c.e").alias("e"), F.col("c.d").alias("d")))
    order = Window.partitionBy(*keys, "_block").orderBy("e")
    running = F.sum("d").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    next_e = F.lead("e").over(order)
    segments = (events.select(*keys, "_block", "e", running.alias("_total"), next_e.alias("_next"))
                .where(((F.col("_next") != F.col("e")) | F.col("_next").isNull()) & (F.col("_total") != 0)))
    seg_end = F.coalesce(F.col("_next"), (F.col("_block") + 1) * F.lit(block_len))
    return segments.select(*keys, F.col("e").alias("first_end"), seg_end.alias("next_end"), F.col("_total").alias(count_col))


def sliding_from_panes(panes: DataFrame, size_seconds: int, slide_seconds: int,
                       keys: Sequence[str] = (), count_col: str = "count",
                       block_seconds: int | None = None, value_col: str = "n") -> DataFrame:
    """Sliding-window sums from pane sums (see module notes); windows whose sum is zero are not emitted."""
    segments = sliding_segments(panes, size_seconds, slide_seconds, keys, count_col, block_seconds, value_col)
    slide = F.lit(slide_seconds * MICROS)
    ends = F.sequence(F.col("first_end"), F.col("next_end") - slide, slide)
    return (segments.select(F.explode(ends).alias("_end"), *keys, count_col)
            .select(F.timestamp_micros("_end").alias("window_end"), *keys, count_col))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact floor division of a bigint by a positive constant."""
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("bigint")


def _sliding_by_panes(df, ts_col, size_seconds, slide_seconds, keys, count_col, block_seconds):
    panes = pane_counts(df, ts_col, slide_seconds, keys)
    return sliding_from_panes(panes, size_seconds, slide_seconds, keys, count_col, block_seconds)


def top_n(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
          rank_col: str = "rnk") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so only ``n`` rows per group and task cross the network.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
            .where(F.col(rank_col) <= n))
