"""Ingestion jobs over the landed tables: typed rows and the quarantine of bad records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import ingest
from eventflow.operators.enrich import parse_messages
from eventflow.sources.tables import read_table


def parsed_user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_user_behavior(read_table(spark, tables_dir, "behavior_log"))


def parsed_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_access_log(read_table(spark, tables_dir, "access_log"))


def parsed_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_ad_clicks(read_table(spark, tables_dir, "ad_click_log"))


def parsed_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_logins(read_table(spark, tables_dir, "login_log"))


def parsed_order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_order_amounts(read_table(spark, tables_dir, "order_amount_log"))


def parsed_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_order_items(read_table(spark, tables_dir, "order_item_lines"))


def parsed_order_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_order_shipping(read_table(spark, tables_dir, "order_ship_lines"))


def parsed_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of visits that share a session id, written like the behaviour log."""
    return ingest.parse_user_behavior(read_table(spark, tables_dir, "session_log"))


def parsed_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_payments(read_table(spark, tables_dir, "payment_log"))


def parsed_score_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_messages(read_table(spark, tables_dir, "score_messages"))


def ingest_user_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user-behaviour rows of every parsable line."""
    return ingest.accepted(parsed_user_behavior(spark, tables_dir), ingest.USER_BEHAVIOR_COLUMNS)


def ingest_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed web hits of every parsable access-log line."""
    return ingest.accepted(parsed_access_log(spark, tables_dir), ingest.ACCESS_LOG_COLUMNS)


def ingest_ad_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ad clicks of every parsable click line."""
    return ingest.accepted(parsed_ad_clicks(spark, tables_dir), ingest.AD_CLICK_COLUMNS)


def ingest_logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed login outcomes of every parsable shipped row."""
    return ingest.accepted(parsed_logins(spark, tables_dir), ingest.LOGIN_COLUMNS)


def ingest_order_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local day, instant and amount of every parsable order line."""
    return ingest.accepted(parsed_order_amounts(spark, tables_dir), ingest.ORDER_AMOUNT_COLUMNS)


def ingest_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id, product and price of every parsable item line (empty lines all-null)."""
    return ingest.accepted(parsed_order_items(spark, tables_dir), ingest.ORDER_ITEM_COLUMNS)


def ingest_order_shipping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order id, date text and address of every parsable shipping line."""
    return ingest.accepted(parsed_order_shipping(spark, tables_dir), ingest.ORDER_SHIPPING_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the ingestion jobs reject: ``source, locator, raw, reason``."""
    parts = [
        ingest.rejected(parsed_user_behavior(spark, tables_dir), "behavior_log", ingest.file_locator()),
        ingest.rejected(parsed_access_log(spark, tables_dir), "access_log", ingest.file_locator()),
        ingest.rejected(parsed_ad_clicks(spark, tables_dir), "ad_click_log", ingest.file_locator()),
        ingest.rejected(parsed_logins(spark, tables_dir), "login_log", ingest.login_locator()),
        ingest.rejected(parsed_order_amounts(spark, tables_dir), "order_amount_log", ingest.file_locator()),
        ingest.rejected(parsed_order_items(spark, tables_dir), "order_item_lines", ingest.file_locator()),
        ingest.rejected(parsed_order_shipping(spark, tables_dir), "order_ship_lines", ingest.file_locator()),
        ingest.rejected(parsed_score_messages(spark, tables_dir), "score_messages", ingest.topic_locator()),
    ]
    return reduce(DataFrame.unionByName, parts)
