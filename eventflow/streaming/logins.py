"""Login warnings from a stream, each user's events spread over buckets of time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS, floor_to, micros
from eventflow.operators.logins import FAIL, LOGIN_MESSAGE, WITHIN_SECONDS

BUCKET_SECONDS = 10


def login_warnings(events: DataFrame, delay: str, within_seconds: int = WITHIN_SECONDS,
                   bucket_seconds: int = BUCKET_SECONDS, message: str = LOGIN_MESSAGE) -> DataFrame:
    """Pairs of neighbouring fails less than ``within_seconds`` apart, once the watermark has passed their bucket.

    State is kept by user and bucket of time, so even a user with most of the
    events fills no task. An event shortly before the end of a bucket also goes
    to the next one, where it may be the first of a pair. Exact repeats of a
    shipped row count once.
    """
    width = bucket_seconds * MICROS
    next_start = floor_to("ts", bucket_seconds) + F.lit(width)
    near_next = next_start - micros("ts") <= F.lit(within_seconds * MICROS)

    def place(at, own: bool):
        return F.struct(at.alias("at"), F.lit(own).alias("own"))

    places = F.filter(F.array(place(F.col("ts"), True), F.when(near_next, place(F.timestamp_micros(next_start), False))),
                      lambda p: p.isNotNull())
    event = F.struct("ts", "received_at", "raw", "host", "outcome", "own")
    placed = events.select("user_id", "ts", "received_at", "raw", "host", "outcome", F.inline(places))
    buckets = (placed.withWatermark("at", delay).groupBy("user_id", F.window("at", f"{bucket_seconds} seconds"))
               .agg(F.array_sort(F.collect_set(event)).alias("events")))
    count = F.size("events") - 1
    pairs = F.zip_with(F.slice("events", F.lit(1), count), F.slice("events", F.lit(2), count),
                       lambda first, last: F.struct(first.alias("first"), last.alias("last")))
    warned = F.filter(pairs, lambda p: p["last"]["own"] & (p["first"]["outcome"] == FAIL) & (p["last"]["outcome"] == FAIL)
                      & (micros(p["last"]["ts"]) - micros(p["first"]["ts"]) < F.lit(within_seconds * MICROS)))
    return buckets.select("user_id", F.inline(warned)).select(
        "user_id", F.unix_seconds("first.ts").alias("first_fail_time"), F.unix_seconds("last.ts").alias("last_fail_time"),
        F.lit(message).alias("message"))
