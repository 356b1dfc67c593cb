"""Order items joined to their order's current shipping record and compared with its payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def current_shipping(shipping: DataFrame) -> DataFrame:
    """Latest shipping row per order (greatest ``file_name, line_no``).

    ``max_by`` is a combinable aggregate, so an order with many changes is
    reduced map-side.
    """
    latest = F.max_by(F.struct("order_date", "address"), F.struct("file_name", "line_no"))
    return (shipping.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(latest.alias("s"))
            .select("order_id", F.col("s.order_date").alias("order_date"), F.col("s.address").alias("address")))


def items_with_shipping(items: DataFrame, shipping: DataFrame) -> DataFrame:
    """Each item with its order's current date and address (null when none).

    A left join on ``order_id``; adaptive execution broadcasts the shipping
    side when its measured size is small and splits skewed orders otherwise.
    """
    return (items.where(F.col("order_id").isNotNull())
            .join(current_shipping(shipping), "order_id", "left")
            .select("file_name", "line_no", "order_id", "product_name", "price", "order_date", "address"))


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """``order_id, items_total, paid_total, difference`` of every order with items or payments.

    Payment lines of equal text (``raw``) are one payment sent again. A side
    that has nothing for an order is null and counts as 0 in the difference.
    Both sides are summed up before they meet, so no order gathers in one task.
    """
    price = (items.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sum("price").cast("decimal(18,2)").alias("items_total")))
    paid = (payments.groupBy("order_id", "raw").agg(F.first("amount").alias("amount")).groupBy("order_id")
            .agg(F.sum("amount").cast("decimal(18,2)").alias("paid_total")))
    zero = F.lit(0).cast("decimal(18,2)")
    return price.join(paid, "order_id", "full").withColumn(
        "difference", (F.coalesce("paid_total", zero) - F.coalesce("items_total", zero)).cast("decimal(18,2)"))
