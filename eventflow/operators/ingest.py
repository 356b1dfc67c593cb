"""Ingestion: raw landed lines to typed rows, with bad lines set apart.

Each ``parse_*`` function takes the raw table and returns one row per
input record holding the typed columns, the raw text and a ``reject_reason``
(null for accepted records), as lazy column expressions. :func:`accepted` and :func:`rejected` split
that into the clean table and the quarantine rows, so a bad line never
fails a job and every record lands on exactly one side.

All parsing is built from column expressions: no Python runs per row, and
the scans keep their filters and column pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions import (
    epoch_seconds_to_ts,
    field,
    parse_datetime,
    split_fields,
    strict_amount,
    strict_long,
    strict_price,
    trim_control,
    utc_text,
    written_date,
)

REASON = "reject_reason"

USER_BEHAVIOR_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "category_id",
                         "behavior", "ts", "session_id"]
ACCESS_LOG_COLUMNS = ["file_name", "line_no", "ip", "user_id", "ts", "method", "url"]
AD_CLICK_COLUMNS = ["file_name", "line_no", "user_id", "ad_id", "province", "city", "ts"]
LOGIN_COLUMNS = ["received_at", "host", "user_id", "ip", "outcome", "ts"]
ORDER_AMOUNT_COLUMNS = ["file_name", "line_no", "day", "ts", "amount"]
ORDER_FIELDS = ["order_no", "user_id", "channel"]
PAYMENT_COLUMNS = ["order_id", "amount"]
ORDER_ITEM_COLUMNS = ["file_name", "line_no", "order_id", "product_name", "price"]
ORDER_SHIPPING_COLUMNS = ["file_name", "line_no", "order_id", "order_date", "address"]

# Access-log time: dd/MM/yyyy:HH:mm:ss, two digits each except the year.
ACCESS_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# Order time: yyyy-MM-dd HH:mm:ss local time.
ORDER_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
ORDER_ZONE = "+08:00"


def _first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, or null when all pass."""
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _trimmed(fields: Column, index: int) -> Column:
    return trim_control(field(fields, index))


def settled(df: DataFrame) -> DataFrame:
    """Compute each column once, even under later filters on the columns.

    A filter such as ``reject_reason IS NULL`` would otherwise be pushed
    below the projection with every parsing expression inlined into it, and
    the parse would run twice per row. Passing the row through a one-element
    ``inline`` keeps filters on parsed columns above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def _with_fields(df: DataFrame, text: Column, separator: str) -> DataFrame:
    """Add the split fields ``_f`` in a projection of their own.

    Splitting is not cheap, so the optimizer keeps this projection apart
    and each line is split once, not once per field read from it.
    """
    return df.withColumn("_f", split_fields(text, separator))


def parse_user_behavior(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Comma-separated ``user,item,category,behavior,epoch_seconds,session``."""
    lines = _with_fields(lines, F.col(line_col), ",")
    f = F.col("_f")
    parsed = lines.select(
        "file_name", "line_no", F.col(line_col).alias("raw"),
        F.size(f).alias("_n"),
        strict_long(_trimmed(f, 0)).alias("user_id"),
        strict_long(_trimmed(f, 1)).alias("item_id"),
        strict_long(_trimmed(f, 2)).alias("category_id"),
        _trimmed(f, 3).alias("behavior"),
        strict_long(_trimmed(f, 4)).alias("_secs"),
        _trimmed(f, 5).alias("session_id"),
    ).withColumn("ts", epoch_seconds_to_ts(F.col("_secs")))
    reason = _first_failure(
        (F.col("_n") < 6, "fewer than 6 fields"),
        (F.col("user_id").isNull(), "user_id is not a 64-bit integer"),
        (F.col("item_id").isNull(), "item_id is not a 64-bit integer"),
        (F.col("category_id").isNull(), "category_id is not a 64-bit integer"),
        (F.col("_secs").isNull(), "time is not a 64-bit integer"),
        (F.col("ts").isNull(), "time out of range"),
    )
    return parsed.withColumn(REASON, reason).drop("_n", "_secs")


def parse_access_log(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Space-separated ``ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url ...``.

    A doubled space yields an empty field, which shifts later fields.
    """
    lines = _with_fields(lines, F.col(line_col), " ")
    f = F.col("_f")
    time_text = _trimmed(f, 3)
    parsed = lines.select(
        "file_name", "line_no", F.col(line_col).alias("raw"),
        F.size(f).alias("_n"),
        _trimmed(f, 0).alias("ip"),
        _trimmed(f, 1).alias("user_id"),
        parse_datetime(time_text, ACCESS_TIME_PATTERN, (3, 2, 1, 4, 5, 6), "UTC").alias("ts"),
        _trimmed(f, 5).alias("method"),
        _trimmed(f, 6).alias("url"),
    )
    reason = _first_failure(
        (F.col("_n") < 7, "fewer than 7 fields"),
        (F.col("ts").isNull(), "time is not a valid dd/MM/yyyy:HH:mm:ss"),
    )
    return parsed.withColumn(REASON, reason).drop("_n")


def parse_ad_clicks(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Comma-separated ``user,ad,province,city,epoch_seconds``."""
    lines = _with_fields(lines, F.col(line_col), ",")
    f = F.col("_f")
    parsed = lines.select(
        "file_name", "line_no", F.col(line_col).alias("raw"),
        F.size(f).alias("_n"),
        strict_long(_trimmed(f, 0)).alias("user_id"),
        strict_long(_trimmed(f, 1)).alias("ad_id"),
        _trimmed(f, 2).alias("province"),
        _trimmed(f, 3).alias("city"),
        strict_long(_trimmed(f, 4)).alias("_secs"),
    ).withColumn("ts", epoch_seconds_to_ts(F.col("_secs")))
    reason = _first_failure(
        (F.col("_n") < 5, "fewer than 5 fields"),
        (F.col("user_id").isNull(), "user_id is not a 64-bit integer"),
        (F.col("ad_id").isNull(), "ad_id is not a 64-bit integer"),
        (F.col("_secs").isNull(), "time is not a 64-bit integer"),
        (F.col("ts").isNull(), "time out of range"),
    )
    return parsed.withColumn(REASON, reason).drop("_n", "_secs")


def parse_logins(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Shipped login lines ``user,ip,outcome,epoch_seconds`` with their envelope."""
    log = _with_fields(log, F.col(line_col), ",")
    f = F.col("_f")
    parsed = log.select(
        "received_at", "host", F.col(line_col).alias("raw"),
        F.size(f).alias("_n"),
        strict_long(_trimmed(f, 0)).alias("user_id"),
        _trimmed(f, 1).alias("ip"),
        _trimmed(f, 2).alias("outcome"),
        strict_long(_trimmed(f, 3)).alias("_secs"),
    ).withColumn("ts", epoch_seconds_to_ts(F.col("_secs")))
    reason = _first_failure(
        (F.col("_n") < 4, "fewer than 4 fields"),
        (F.col("user_id").isNull(), "user_id is not a 64-bit integer"),
        (F.col("_secs").isNull(), "time is not a 64-bit integer"),
        (F.col("ts").isNull(), "time out of range"),
    )
    return parsed.withColumn(REASON, reason).drop("_n", "_secs")


def parse_order_amounts(lines: DataFrame, line_col: str = "line", zone: str = ORDER_ZONE) -> DataFrame:
    """Tab-separated order lines: field 1 is the amount, field 6 the local time.

    ``order_no``, ``user_id`` and ``channel`` (fields 0, 2 and 4) come as written
    and never reject a line; a user that is no 64-bit integer is null.
    """
    lines = _with_fields(lines, F.col(line_col), "\t")
    f = F.col("_f")
    time_text = _trimmed(f, 6)
    ts = parse_datetime(time_text, ORDER_TIME_PATTERN, (1, 2, 3, 4, 5, 6), zone)
    parsed = lines.select(
        "file_name", "line_no", F.col(line_col).alias("raw"),
        F.size(f).alias("_n"),
        strict_amount(_trimmed(f, 1)).alias("amount"),
        ts.alias("ts"),
        F.when(ts.isNotNull(), written_date(time_text, ORDER_TIME_PATTERN, (1, 2, 3))).alias("day"),
        _trimmed(f, 0).alias("order_no"), strict_long(_trimmed(f, 2)).alias("user_id"), _trimmed(f, 4).alias("channel"),
    )
    reason = _first_failure(
        (F.col("_n") < 7, "fewer than 7 fields"),
        (F.col("amount").isNull(), "amount is not a decimal with up to 2 places"),
        (F.col("ts").isNull(), "time is not a valid yyyy-MM-dd HH:mm:ss"),
    )
    return parsed.withColumn(REASON, reason).drop("_n")


def parse_payments(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Payment lines: written like order lines, but field 0 must be the ``order_id`` of the items paid for."""
    parsed = parse_order_amounts(lines, line_col).withColumn("order_id", strict_long("order_no"))
    return parsed.withColumn(REASON, F.coalesce(
        F.col(REASON), F.when(F.col("order_id").isNull(), "order_id is not a 64-bit integer")))


def parse_order_items(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Untrimmed ``order_id,product_name,price``; an empty line is an all-null item."""
    text = F.col(line_col)
    lines = _with_fields(lines, text, ",")
    f = F.col("_f")
    empty = text == ""
    parsed = lines.select(
        "file_name", "line_no", text.alias("raw"), empty.alias("_empty"),
        F.size(f).alias("_n"),
        strict_long(field(f, 0)).alias("order_id"),
        field(f, 1).alias("product_name"),
        strict_price(field(f, 2)).alias("price"),
    )
    reason = F.when(~F.col("_empty"), _first_failure(
        (F.col("_n") < 3, "fewer than 3 fields"),
        (F.col("order_id").isNull(), "order_id is not a 64-bit integer"),
        (F.col("price").isNull(), "price is not a decimal with up to 2 places"),
    ))
    return (parsed.withColumn(REASON, reason)
            .withColumn("product_name", F.when(~F.col("_empty"), F.col("product_name")))
            .drop("_n", "_empty"))


def parse_order_shipping(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Untrimmed ``order_id,order_date,address``; an empty line is an all-null record."""
    text = F.col(line_col)
    lines = _with_fields(lines, text, ",")
    f = F.col("_f")
    empty = text == ""
    parsed = lines.select(
        "file_name", "line_no", text.alias("raw"), empty.alias("_empty"),
        F.size(f).alias("_n"),
        strict_long(field(f, 0)).alias("order_id"),
        field(f, 1).alias("order_date"),
        field(f, 2).alias("address"),
    )
    reason = F.when(~F.col("_empty"), _first_failure(
        (F.col("_n") < 3, "fewer than 3 fields"),
        (F.col("order_id").isNull(), "order_id is not a 64-bit integer"),
    ))
    return (parsed.withColumn(REASON, reason)
            .withColumn("order_date", F.when(~F.col("_empty"), F.col("order_date")))
            .withColumn("address", F.when(~F.col("_empty"), F.col("address")))
            .drop("_n", "_empty"))


def delivered_at(file_name: str = "file_name") -> Column:
    """End of the day named in the path (``dt=yyyy-mm-dd``) by which a line had arrived, or now without one."""
    day = F.regexp_extract(file_name, "dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")
    return F.coalesce(F.timestamp_seconds((F.unix_date(day) + 1) * F.lit(86_400)), F.current_timestamp())


def rejecting_ahead(parsed: DataFrame, arrival: Column | None = None) -> DataFrame:
    """Also reject records whose ``ts`` lies more than a day after they arrived.

    For streams with a watermark: one time written in milliseconds would move it
    thousands of years on, and all later rows would count as late.
    """
    latest = (delivered_at() if arrival is None else arrival) + F.make_dt_interval(days=F.lit(1))
    return parsed.withColumn(REASON, F.coalesce(F.col(REASON), F.when(F.col("ts") > latest, "time lies after the delivery")))


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The accepted records of a parsed table, with the given columns.

    Only the requested columns (and the reason) are computed, once per record.
    """
    return settled(parsed.select(*columns, REASON)).where(F.col(REASON).isNull()).drop(REASON)


def file_locator() -> Column:
    return F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))


def login_locator() -> Column:
    return F.concat(F.col("host"), F.lit("@"), utc_text(F.col("received_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def topic_locator() -> Column:
    return F.concat(F.col("kafka_partition").cast("string"), F.lit(":"), F.col("kafka_offset").cast("string"))


def rejected(parsed: DataFrame, source: str, locator: Column) -> DataFrame:
    """Quarantine rows ``source, locator, raw, reason`` of a parsed table."""
    keyed = settled(parsed.select(locator.alias("locator"), "raw", REASON))
    return keyed.where(F.col(REASON).isNotNull()).select(
        F.lit(source).alias("source"), "locator", "raw", F.col(REASON).alias("reason"))
