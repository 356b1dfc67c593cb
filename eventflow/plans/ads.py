"""Ad-click jobs: daily cap with alerts, and clicks per province per sliding hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import fraud, spikes
from eventflow.operators.ingest import file_locator, rejected
from eventflow.operators.windows import pane_counts, sliding_segments
from eventflow.plans.ingestion import ingest_ad_clicks, parsed_ad_clicks
from eventflow.sinks.tables import replace_table


def click_cap_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click numbered in its user, ad and UTC day and tagged pass, alert or drop."""
    return fraud.click_cap_filter(ingest_ad_clicks(spark, tables_dir))


def capped_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 101 clicks of every user, ad and UTC day, tagged pass or alert."""
    return fraud.capped_clicks(ingest_ad_clicks(spark, tables_dir))


def blacklist_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per user, ad and UTC day with more than 100 clicks."""
    return fraud.blacklist_alerts(capped_clicks(spark, tables_dir))


def ad_clicks_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parsed clicks per province in 1 h windows sliding by 5 s."""
    return fraud.clicks_by_province(ingest_ad_clicks(spark, tables_dir))


def ad_click_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks that passed the daily cap, per province in 1 h windows sliding by 5 s."""
    return fraud.passed_clicks_by_province(capped_clicks(spark, tables_dir))


def run_ad_click_job(spark: SparkSession, tables_dir: str, output_dir: str) -> None:
    """The whole ad job as a batch: province counts, alerts and rejected lines as tables.

    The capped clicks (first 101 of each user, ad and day) are written once
    and both outputs are read from them, so the cap is computed a single time.
    """
    tagged_path = f"{output_dir}/capped_clicks"
    replace_table(capped_clicks(spark, tables_dir), tagged_path)
    tagged = spark.read.parquet(tagged_path)
    replace_table(fraud.passed_clicks_by_province(tagged), f"{output_dir}/province_clicks")
    replace_table(fraud.blacklist_alerts(tagged), f"{output_dir}/alerts")
    replace_table(rejected(parsed_ad_clicks(spark, tables_dir), "ad_click_log", file_locator()),
                  f"{output_dir}/rejected")


def province_click_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when a province's hourly clicks rise above five times their median of the past day."""
    panes = pane_counts(ingest_ad_clicks(spark, tables_dir), "ts", fraud.PROVINCE_SLIDE_SECONDS, ["province"])
    segments = sliding_segments(panes, fraud.PROVINCE_WINDOW_SECONDS, fraud.PROVINCE_SLIDE_SECONDS, ["province"])
    return spikes.spikes(segments, ["province"], fraud.PROVINCE_SLIDE_SECONDS).withColumnRenamed("peak", "peak_clicks")
