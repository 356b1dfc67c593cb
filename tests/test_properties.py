"""Properties that tie the jobs together, on the sf0.01 tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from eventflow.plans import ads, ingestion, revenue, visitors


def test_slot_counts_never_exceed_exact_visitors(spark, medium_dir):
    exact = {r.window_end: r.uv for r in visitors.unique_visitors_hourly(spark, medium_dir).collect()}
    slots = {r.window_end: r.uv for r in visitors.unique_visitors_bitmap(spark, medium_dir).collect()}
    assert slots.keys() == exact.keys()
    assert all(slots[w] <= exact[w] for w in exact)
    daily = visitors.unique_visitors_daily(spark, medium_dir).collect()
    assert sum(r.uv for r in daily) <= sum(exact.values())


def test_click_statuses_partition_the_clicks(spark, medium_dir):
    tagged = ads.click_cap_filter(spark, medium_dir)
    assert tagged.count() == ingestion.ingest_ad_clicks(spark, medium_dir).count()
    groups = (tagged.groupBy("user_id", "ad_id", "day")
              .agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("status") == "alert").cast("int")).alias("alerts"),
                   F.sum((F.col("status") == "pass").cast("int")).alias("passed")))
    bad = groups.where(((F.col("n") > 100) & (F.col("alerts") != 1)) | ((F.col("n") <= 100) & (F.col("alerts") != 0))
                       | (F.col("passed") != F.least(F.col("n"), F.lit(100))))
    assert bad.count() == 0
    assert ads.blacklist_alerts(spark, medium_dir).count() == groups.where("n > 100").count()


def test_passed_province_counts_follow_the_law(spark, medium_dir):
    passed = ads.click_cap_filter(spark, medium_dir).where("status = 'pass'").count()
    fraud = ads.ad_click_fraud(spark, medium_dir)
    assert fraud.agg(F.sum("clicks")).first()[0] == 720 * passed
    everything = ads.ad_clicks_by_province(spark, medium_dir)
    over = fraud.alias("f").join(everything.alias("a"), ["window_end", "province"], "left") \
        .where(F.col("a.clicks").isNull() | (F.col("f.clicks") > F.col("a.clicks")))
    assert over.count() == 0


def test_last_running_total_equals_daily_total(spark, medium_dir):
    running = revenue.running_daily_total(spark, medium_dir)
    last = {r.day: r.total for r in running.groupBy("day").agg(F.max_by("total", "tick_end").alias("total")).collect()}
    daily = {r.day: r.total for r in revenue.daily_order_total(spark, medium_dir).collect()}
    assert last == daily


def test_hot_click_group_numbers_and_cap(spark, small_dir):
    from pyspark.sql import Window

    from eventflow.operators import fraud

    clicks = ingestion.ingest_ad_clicks(spark, small_dir)
    # Built from the table: every click moved into one user, ad and day,
    # keeping its time of day, so one group holds all clicks.
    hot = (clicks.withColumn("user_id", F.lit(7).cast("bigint")).withColumn("ad_id", F.lit(9).cast("bigint"))
           .withColumn("ts", F.timestamp_seconds(F.lit(1_709_856_000) + F.unix_seconds("ts") % 86400)))
    tagged = fraud.tag_clicks(hot, cap=100)
    order = Window.partitionBy("user_id", "ad_id").orderBy("ts", "file_name", "line_no")
    want = hot.select("file_name", "line_no", F.row_number().over(order).cast("bigint").alias("click_no"))
    assert Counter(tuple(r) for r in tagged.select("file_name", "line_no", "click_no").collect()) == \
        Counter(tuple(r) for r in want.collect())
    capped = fraud.capped_clicks(hot, cap=100)
    assert capped.where("status = 'pass'").count() == 100 and capped.where("status = 'alert'").count() == 1
