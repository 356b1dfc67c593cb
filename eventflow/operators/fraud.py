"""Ad-click fraud: a daily click cap per user and ad, alerts, province counts.

Clicks are numbered within (user, ad, UTC day) in ``ts, file_name,
line_no`` order. Clicks up to the cap pass, the first click over it raises
the alert, later ones are dropped.

* Tagging every click needs every click's number: it uses the chunked
  running count, so a click bot's burst is spread over tasks by second.
* The passed clicks and the alerts only need the first ``cap + 1`` clicks
  of a group: ``row_number() <= cap + 1`` lets each task keep at most that
  many rows per group before the shuffle, so even a group holding a third
  of all clicks moves at most ``cap + 1`` rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions import utc_date
from eventflow.operators.running import row_numbers, time_chunk
from eventflow.operators.windows import sliding_count

CLICK_CAP = 100
PROVINCE_WINDOW_SECONDS = 3600
PROVINCE_SLIDE_SECONDS = 5
ALERT_MESSAGE = "blacklisted: clicked the same ad more than {cap} times in one day"

PASS, ALERT, DROP = "pass", "alert", "drop"


def tag_clicks(clicks: DataFrame, cap: int = CLICK_CAP, chunk_seconds: int = 1,
               start: DataFrame | None = None) -> DataFrame:
    """Number each click in its user, ad and UTC day and tag it pass, alert or drop.

    Keeps all click columns and adds ``day, click_no, status``. ``start`` has
    the clicks (``carried``) that a user, ad and day have before these.
    """
    dated = clicks.withColumn("day", utc_date("ts"))
    numbered = row_numbers(dated, ["user_id", "ad_id", "day"], ["ts", "file_name", "line_no"],
                           time_chunk("ts", chunk_seconds), "click_no", start)
    status = (F.when(F.col("click_no") <= cap, PASS)
              .when(F.col("click_no") == cap + 1, ALERT).otherwise(DROP))
    return numbered.withColumn("status", status)


def click_cap_filter(clicks: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    """``file_name, line_no, user_id, ad_id, day, click_no, status`` for every click."""
    return tag_clicks(clicks, cap).select("file_name", "line_no", "user_id", "ad_id", "day",
                                          "click_no", "status")


def first_clicks(clicks: DataFrame, keep: int) -> DataFrame:
    """The first ``keep`` clicks of every user, ad and UTC day, with ``day, click_no``."""
    dated = clicks.withColumn("day", utc_date("ts"))
    order = Window.partitionBy("user_id", "ad_id", "day").orderBy("ts", "file_name", "line_no")
    return (dated.withColumn("click_no", F.row_number().over(order).cast("bigint"))
            .where(F.col("click_no") <= keep))


def capped_clicks(clicks: DataFrame, cap: int = CLICK_CAP) -> DataFrame:
    """The first ``cap + 1`` clicks per group, tagged pass or alert (the rest would be drops)."""
    status = F.when(F.col("click_no") <= cap, PASS).otherwise(ALERT)
    return first_clicks(clicks, cap + 1).withColumn("status", status)


def blacklist_alerts(tagged: DataFrame, cap: int = CLICK_CAP, message: str = ALERT_MESSAGE) -> DataFrame:
    """One alert per user, ad and day over the cap, from tagged (or capped) clicks."""
    return tagged.where(F.col("status") == ALERT).select(
        "user_id", "ad_id", "day", "ts", "file_name", "line_no",
        F.lit(message.format(cap=cap)).alias("message"))


def clicks_by_province(clicks: DataFrame, size_seconds: int = PROVINCE_WINDOW_SECONDS,
                       slide_seconds: int = PROVINCE_SLIDE_SECONDS) -> DataFrame:
    """Clicks per province in sliding windows: ``window_end, province, clicks``."""
    return sliding_count(clicks.select("ts", "province"), "ts", size_seconds, slide_seconds,
                         ["province"], "clicks")


def passed_clicks_by_province(tagged: DataFrame, size_seconds: int = PROVINCE_WINDOW_SECONDS,
                              slide_seconds: int = PROVINCE_SLIDE_SECONDS) -> DataFrame:
    """Province counts of the clicks that passed the cap (from tagged or capped clicks)."""
    return clicks_by_province(tagged.where(F.col("status") == PASS), size_seconds, slide_seconds)
