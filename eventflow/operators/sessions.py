"""Visits of several steps: the path of pages seen, and how far visits get towards a purchase.

A session is all rows with the same session id. One session may hold a large
share of all rows (a crawler's), so its rows are dealt to tasks by id and time
block. What has to pass from block to block is a small table of one row for each
session and block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions import utc_date
from eventflow.operators.running import time_chunk

BLOCK_SECONDS = 3600
VIEW, CART, BUY = "p", "c", "b"


def page_paths(rows: DataFrame, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """``session_id, step, item_id, ts, dwell_seconds`` of every page view.

    Steps are numbered from 1 by time, then by item. ``dwell_seconds`` is the
    time to the session's next view, null for its last. Views equal in session,
    time and item count once; rows without a session id are left out.
    """
    views = (rows.where((F.lower("behavior") == VIEW) & (F.col("session_id") != ""))
             .select("session_id", time_chunk("ts", block_seconds).alias("_block"), "ts", "item_id")
             .repartition("session_id", "_block").dropDuplicates())
    by_block = Window.partitionBy("session_id").orderBy("_block")
    blocks = (views.groupBy("session_id", "_block").agg(F.count("*").alias("_n"), F.min("ts").alias("_first"))
              .select("session_id", "_block",
                      F.coalesce(F.sum("_n").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                      F.lead("_first").over(by_block).alias("_next_block")))
    inside = Window.partitionBy("session_id", "_block").orderBy("ts", "item_id")
    following = F.coalesce(F.lead("ts").over(inside), F.col("_next_block"))
    return views.join(blocks, ["session_id", "_block"]).select(
        "session_id", (F.col("_before") + F.row_number().over(inside)).alias("step"), "item_id", "ts",
        (F.unix_seconds(following) - F.unix_seconds("ts")).alias("dwell_seconds"))


def purchase_funnel(rows: DataFrame) -> DataFrame:
    """Per UTC day of the first row: ``sessions``, and how many ``viewed``, then ``carted``, then ``bought``.

    Each step counts from the first time of the step before. First and last
    times are combined before rows meet, so no session gathers in one task. They
    settle all sessions but those that used the cart before their first view and
    again after it; only for these the cart rows are looked at once more.
    """
    rows = rows.where(F.col("session_id") != "").select("session_id", F.lower("behavior").alias("code"), "ts")

    def when(code: str):
        return F.when(F.col("code") == code, F.col("ts"))

    seen = rows.groupBy("session_id").agg(
        F.min("ts").alias("start"), F.min(when(VIEW)).alias("view"), F.min(when(CART)).alias("cart"),
        F.max(when(CART)).alias("last_cart"), F.max(when(BUY)).alias("last_buy"))
    unsettled = seen.where("cart < view AND last_cart >= view AND last_buy >= view").select("session_id", "view")
    again = (rows.where(F.col("code") == CART).join(unsettled, "session_id").where("ts >= view")
             .groupBy("session_id").agg(F.min("ts").alias("cart_again")))
    carted = F.coalesce(F.col("last_cart") >= F.col("view"), F.lit(False))
    in_cart = F.greatest(F.coalesce("cart_again", "cart"), "view")
    bought = F.coalesce(carted & (F.col("last_buy") >= in_cart), F.lit(False))
    return (seen.join(again, "session_id", "left").groupBy(utc_date("start").alias("day"))
            .agg(F.count("*").alias("sessions"), F.count("view").alias("viewed"),
                 F.count_if(carted).alias("carted"), F.count_if(bought).alias("bought")))
