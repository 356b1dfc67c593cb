"""Times when counts per sliding window rise far above what is usual for their key.

Counts stay equal over many neighbouring windows, so all work is done on
stretches of equal counts instead of single windows. Every stretch is also moved
on by one to 24 hours, and at each place where any of them changes the count of
that window and those of the same time in the past day stand side by side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS
from eventflow.operators.windows import floor_div

HOUR = 3600
BASELINE_HOURS = 24
FACTOR = 5


def spikes(segments: DataFrame, keys: Sequence[str], slide_seconds: int, count_col: str = "count",
           factor: float = FACTOR, hours: int = BASELINE_HOURS, block_hours: int = 24) -> DataFrame:
    """``*keys, spike_start, spike_end, peak, baseline`` of every unbroken run of high windows.

    ``segments`` comes from :func:`eventflow.operators.windows.sliding_segments`.
    The baseline of a window is the median count of the windows that end 1, 2,
    ... ``hours`` hours before, empty ones included, and 1 at least. A window is
    high if it counts more than ``factor`` times its baseline, and ends no less
    than ``hours`` hours after the key's first window. Start and end are the ends
    of the run's first and last window; its baseline is that of the first.
    """
    hour, block_len = HOUR * MICROS, block_hours * HOUR * MICROS
    lags = list(range(hours + 1))
    moved = segments.select(*keys, F.col(count_col).alias("_n"), F.col("first_end").alias("_from"),
                            F.col("next_end").alias("_to"), F.explode(F.array(*map(F.lit, lags))).alias("_lag"))
    moved = moved.withColumns({c: F.col(c) + F.col("_lag") * F.lit(hour) for c in ("_from", "_to")})
    moved = moved.withColumn("_block", F.explode(F.sequence(
        floor_div(F.col("_from"), block_len), floor_div(F.col("_to") - 1, block_len))))
    block_start = F.col("_block") * F.lit(block_len)
    changes = F.filter(F.array(
        F.struct(F.greatest("_from", block_start).alias("at"), F.col("_n").alias("by")),
        F.struct(F.col("_to").alias("at"), (-F.col("_n")).alias("by"))), lambda c: c["at"] < block_start + F.lit(block_len))
    at_once = (moved.select(*keys, "_block", "_lag", F.inline(changes)).groupBy(*keys, "_block", "at")
               .agg(*[F.sum(F.when(F.col("_lag") == k, F.col("by")).otherwise(0)).alias(f"_{k}") for k in lags]))

    in_block = Window.partitionBy(*keys, "_block").orderBy("at")
    so_far = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = at_once.select(*keys, "at", F.coalesce(F.lead("at").over(in_block), (F.col("_block") + 1) * F.lit(block_len)).alias("until"),
                            *[F.sum(f"_{k}").over(so_far).alias(f"_{k}") for k in lags])
    past = F.array_sort(F.array(*[F.col(f"_{k}") for k in lags[1:]]))
    median = (F.get(past, F.lit((hours - 1) // 2)) + F.get(past, F.lit(hours // 2))) / 2
    begins = segments.groupBy(*keys).agg(F.min("first_end").alias("_begin"))
    high = (counts.select(*keys, "at", "until", F.col("_0").alias("peak"), F.greatest(median, F.lit(1.0)).alias("baseline"))
            .where(F.col("peak") > factor * F.col("baseline"))
            .join(begins, list(keys)).where(F.col("at") >= F.col("_begin") + F.lit(hours * hour)))

    # One row for each change of a count: as many as the time has steps at most, however many rows were counted.
    in_order = Window.partitionBy(*keys).orderBy("at")
    new = F.coalesce(F.lag("until").over(in_order) != F.col("at"), F.lit(True)).cast("int")
    runs = high.withColumn("_new", new).withColumn("_run", F.sum("_new").over(in_order))
    return (runs.groupBy(*keys, "_run")
            .agg(F.min("at").alias("_start"), F.max("until").alias("_end"), F.max("peak").alias("peak"),
                 F.min_by("baseline", "at").alias("baseline"))
            .select(*keys, F.timestamp_micros("_start").alias("spike_start"),
                    F.timestamp_micros(F.col("_end") - F.lit(slide_seconds * MICROS)).alias("spike_end"), "peak", "baseline"))
