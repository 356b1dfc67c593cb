"""Consecutive failed logins: a fail directly followed by a fail within a gap.

Per user, events are ordered by ``ts, received_at, line``. A warning is a
pair of neighbouring events that are both exactly ``fail`` with the second
less than ``within_seconds`` after the first; any other event in between
breaks a pair, and pairs overlap.

Events are cut into (user, time bucket) groups so one busy user is spread
over tasks. Each event is also copied into the next bucket when it lies
within ``within_seconds`` of that bucket's start: a pair's first event is
then always present next to its second, together with every event between
them, so ``lag`` inside the bucket finds the true neighbour whenever the
gap is short enough to matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS, micros

WITHIN_SECONDS = 3
FAIL = "fail"
LOGIN_MESSAGE = "login fail!"


def consecutive_failures(events: DataFrame, within_seconds: int = WITHIN_SECONDS,
                         bucket_seconds: int = 60, message: str = LOGIN_MESSAGE) -> DataFrame:
    """``user_id, first_fail_time, last_fail_time, message`` (times in epoch seconds).

    ``events`` are parsed logins (``user_id, outcome, ts, received_at, host``
    and the line text ``raw``). Exact repeats of a shipped row (same
    ``received_at, host, raw``) count once; they are dropped inside the same
    sorted partitions, without a shuffle of their own.
    """
    if bucket_seconds < within_seconds:
        raise ValueError("bucket must be at least as long as the gap")
    width = bucket_seconds * MICROS
    m = micros("ts")
    bucket = ((m - F.pmod(m, F.lit(width))) / F.lit(width)).cast("bigint")
    near_next = F.pmod(m, F.lit(width)) >= F.lit(width - within_seconds * MICROS)
    rows = events.select("user_id", "outcome", "ts", "received_at", "host", "raw",
                         bucket.alias("_bucket"), F.lit(True).alias("_own"))
    copies = (rows.where(near_next)
              .withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False)))
    order = Window.partitionBy("user_id", "_bucket").orderBy("ts", "received_at", "raw", "host")
    # Exact repeats of a shipped row sort next to each other; keep the first.
    repeat = ((F.lag("received_at").over(order) == F.col("received_at"))
              & (F.lag("raw").over(order) == F.col("raw"))
              & (F.lag("host").over(order) == F.col("host")))
    distinct_rows = (rows.unionByName(copies).withColumn("_repeat", F.coalesce(repeat, F.lit(False)))
                     .where(~F.col("_repeat")))
    paired = distinct_rows.select("user_id", "outcome", "ts", "_own",
                                  F.lag("outcome").over(order).alias("_prev_outcome"),
                                  F.lag("ts").over(order).alias("_prev_ts"))
    gap_ok = (micros("ts") - micros("_prev_ts")) < F.lit(within_seconds * MICROS)
    return (paired.where(F.col("_own") & (F.col("outcome") == FAIL) & (F.col("_prev_outcome") == FAIL)
                         & gap_ok)
            .select("user_id",
                    F.unix_seconds("_prev_ts").alias("first_fail_time"),
                    F.unix_seconds("ts").alias("last_fail_time"),
                    F.lit(message).alias("message")))
