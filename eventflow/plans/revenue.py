"""Order jobs: revenue per local day, its running total, items with shipping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import ingest, orders, revenue
from eventflow.plans.ingestion import (ingest_order_amounts, ingest_order_items, ingest_order_shipping, parsed_order_amounts,
                                       parsed_payments)


def daily_order_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue per UTC+8 day."""
    return revenue.daily_order_total(ingest_order_amounts(spark, tables_dir))


def running_daily_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each UTC+8 day's total so far at every 5 s tick holding one of its orders."""
    return revenue.running_daily_total(ingest_order_amounts(spark, tables_dir))


def order_items_with_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order items with the current shipping date and address of their order."""
    return orders.items_with_shipping(ingest_order_items(spark, tables_dir),
                                      ingest_order_shipping(spark, tables_dir))


def order_revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, refunds and net revenue per UTC+8 day and sales channel."""
    return revenue.revenue_by_channel(ingest.accepted(parsed_order_amounts(spark, tables_dir), ["day", "channel", "amount"]))


def order_payment_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each order's items cost next to what was paid for it."""
    payments = ingest.accepted(parsed_payments(spark, tables_dir), [*ingest.PAYMENT_COLUMNS, "raw"])
    return orders.reconcile_payments(ingest_order_items(spark, tables_dir), payments)
