"""Order revenue per local day and its running total within the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS, floor_to

TICK_SECONDS = 5


def daily_order_total(orders: DataFrame) -> DataFrame:
    """Exact decimal revenue per local day: ``day, total``."""
    return orders.groupBy("day").agg(F.sum("amount").cast("decimal(18,2)").alias("total"))


def revenue_by_channel(orders: DataFrame) -> DataFrame:
    """Per local day and sales channel: ``sales``, ``refunds`` (amounts below 0) and ``net``, all exact."""
    refund = F.col("amount") < 0
    sales, refunds = (F.sum(F.when(own, F.col("amount")).otherwise(0)) for own in (~refund, refund))
    return orders.groupBy("day", "channel").agg(
        sales.cast("decimal(18,2)").alias("sales"), refunds.cast("decimal(18,2)").alias("refunds"),
        F.sum("amount").cast("decimal(18,2)").alias("net"))


def running_daily_total(orders: DataFrame, tick_seconds: int = TICK_SECONDS) -> DataFrame:
    """The day's total so far at the end of every tick holding one of its orders.

    Orders are first summed per day and tick (combinable), then a running
    sum over the ticks of each day, which are at most a day's worth of
    ticks whatever the order volume.
    """
    ticks = (orders.withColumn("_tick_end", floor_to("ts", tick_seconds) + F.lit(tick_seconds * MICROS))
             .groupBy("day", "_tick_end").agg(F.sum("amount").alias("_amount")))
    so_far = Window.partitionBy("day").orderBy("_tick_end").rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)
    return ticks.select("day", F.timestamp_micros("_tick_end").alias("tick_end"),
                        F.sum("_amount").over(so_far).cast("decimal(18,2)").alias("total"))
