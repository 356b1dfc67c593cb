"""Jobs whose result is not fixed by one statement, checked by their laws."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventflow.operators import ingest
from eventflow.plans import ingestion, scores, visitors
from eventflow.sources.kafka import decode_records
from eventflow.sources.tables import read_table

PARSERS = {
    "behavior_log": ingestion.parsed_user_behavior,
    "access_log": ingestion.parsed_access_log,
    "ad_click_log": ingestion.parsed_ad_clicks,
    "login_log": ingestion.parsed_logins,
    "order_amount_log": ingestion.parsed_order_amounts,
    "order_item_lines": ingestion.parsed_order_items,
    "order_ship_lines": ingestion.parsed_order_shipping,
    "score_messages": ingestion.parsed_score_messages,
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_quarantine_and_accepted_partition_every_table(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    bad = ingestion.quarantine_bad_lines(spark, tables_dir)
    bad_counts = {r.source: r["count"] for r in bad.groupBy("source").count().collect()}
    for table, parse in PARSERS.items():
        parsed = parse(spark, tables_dir)
        total = read_table(spark, tables_dir, table).count()
        good = parsed.where(F.col(ingest.REASON).isNull()).count()
        assert good + bad_counts.get(table, 0) == total, table
    assert bad.where(F.col("reason").isNull() | F.col("raw").isNull() | F.col("locator").isNull()).count() == 0


def test_approx_visitors_within_bound(spark, medium_dir):
    exact = {r.window_end: r.uv for r in visitors.unique_visitors_hourly(spark, medium_dir).collect()}
    approx = {r.window_end: r.uv_estimate for r in visitors.approx_unique_visitors_hourly(spark, medium_dir).collect()}
    assert exact.keys() == approx.keys()
    for window, uv in exact.items():
        assert abs(approx[window] - uv) <= max(2, 0.05 * uv)


def test_kafka_records_round_trip(spark, small_dir):
    records = scores.kafka_sink(spark, small_dir)
    assert records.where(F.col("key").isNotNull()).count() == 0
    values = sorted(json.dumps(json.loads(r[0]), sort_keys=True)
                    for r in records.select(F.decode("value", "UTF-8")).collect())
    want = sorted(json.dumps(json.loads(r.value), sort_keys=True)
                  for r in scores.etl_enrich_json(spark, small_dir).collect())
    assert values == want


def test_decode_topic_records_restores_messages(spark, small_dir):
    messages = read_table(spark, small_dir, "score_messages")
    as_records = messages.select("topic", F.col("kafka_partition").alias("partition"),
                                 F.col("kafka_offset").alias("offset"), F.col("kafka_ts").alias("timestamp"),
                                 F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))
    assert decode_records(as_records).exceptAll(messages).count() == 0
    assert messages.exceptAll(decode_records(as_records)).count() == 0


def test_stored_window_counts_equal_slot_counts(spark, small_dir):
    stored = visitors.upsert_window_counts(spark, small_dir)
    assert stored.groupBy("window_end").count().where("count > 1").count() == 0
    expected = visitors.unique_visitors_bitmap(spark, small_dir)
    assert stored.exceptAll(expected).count() == 0 and expected.exceptAll(stored).count() == 0


def test_job_runs_publish_results_and_rejects(spark, small_dir, tmp_path):
    from eventflow.plans import publish

    publish.run_page_views(spark, small_dir, str(tmp_path / "pv"))
    publish.run_page_views(spark, small_dir, str(tmp_path / "pv"))  # a rerun replaces the tables
    result = spark.read.parquet(str(tmp_path / "pv" / "result"))
    assert result.exceptAll(visitors.page_views_hourly(spark, small_dir)).count() == 0
    assert result.count() == visitors.page_views_hourly(spark, small_dir).count()
    rejected = spark.read.parquet(str(tmp_path / "pv" / "rejected"))
    assert set(r.source for r in rejected.collect()) == {"behavior_log"}


def test_refreshing_lookup_keeps_last_good_snapshot(spark):
    from eventflow.sources.lookup import NoSnapshotError, RefreshingLookup

    now = [0.0]
    reads = []
    frames = {
        "empty": spark.createDataFrame([], "area string"),
        "one": spark.createDataFrame([("AREA_1",)], "area string"),
        "two": spark.createDataFrame([("AREA_2",)], "area string"),
    }

    def read():
        reads.append(now[0])
        return frames[script[len(reads) - 1]]

    script = ["empty", "one", "empty", "two"]
    lookup = RefreshingLookup(read, interval_seconds=60, clock=lambda: now[0])
    with pytest.raises(NoSnapshotError):
        lookup.current()
    now[0] = 30
    with pytest.raises(NoSnapshotError):
        lookup.current()  # not due yet: no new read
    now[0] = 61
    assert lookup.current().first().area == "AREA_1"
    now[0] = 122
    assert lookup.current().first().area == "AREA_1"  # an empty read keeps the last snapshot
    now[0] = 183
    assert lookup.current().first().area == "AREA_2"
    assert reads == [0.0, 61, 122, 183]


@pytest.mark.parametrize("job", ["page_views", "daily_total", "click_days", "login_locators", "running_total"])
def test_results_do_not_depend_on_session_time_zone(spark, small_dir, job):
    from eventflow.plans import ads, revenue

    def result():
        if job == "page_views":
            df = visitors.page_views_hourly(spark, small_dir)
        elif job == "daily_total":
            df = revenue.daily_order_total(spark, small_dir)
        elif job == "click_days":
            df = ads.click_cap_filter(spark, small_dir)
        elif job == "login_locators":
            df = ingestion.quarantine_bad_lines(spark, small_dir).where("source = 'login_log'")
        else:
            df = revenue.running_daily_total(spark, small_dir)
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c)
                for c, t in df.dtypes]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    original = spark.conf.get("spark.sql.session.timeZone")
    in_utc = result()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        elsewhere = result()
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert elsewhere == in_utc


def test_ad_job_writes_counts_alerts_and_rejects(spark, small_dir, tmp_path):
    from eventflow.plans import ads

    ads.run_ad_click_job(spark, small_dir, str(tmp_path / "ads"))
    counts = spark.read.parquet(str(tmp_path / "ads" / "province_clicks"))
    assert counts.exceptAll(ads.ad_click_fraud(spark, small_dir)).count() == 0
    assert counts.count() == ads.ad_click_fraud(spark, small_dir).count()
    alerts = spark.read.parquet(str(tmp_path / "ads" / "alerts"))
    assert alerts.count() == ads.blacklist_alerts(spark, small_dir).count()
    rejected = spark.read.parquet(str(tmp_path / "ads" / "rejected"))
    total = read_table(spark, small_dir, "ad_click_log").count()
    assert rejected.count() + ingestion.ingest_ad_clicks(spark, small_dir).count() == total


def test_stored_lookup_may_be_replaced_emptied_or_damaged(spark, tmp_path):
    from eventflow.sources.lookup import RefreshingLookup

    path, schema = tmp_path / "areas", "area string"

    def store(*areas):
        spark.createDataFrame([(a,) for a in areas], schema).write.mode("overwrite").parquet(str(path))

    def areas():
        return sorted(r.area for r in lookup.current().collect())

    lookup = RefreshingLookup(lambda: spark.read.schema(schema).parquet(str(path)), interval_seconds=0)
    store("north", "south")
    assert areas() == ["north", "south"]
    store("east")
    assert areas() == ["east"]
    store()
    assert areas() == ["east"]
    # Made-up damage: the file is no Parquet at all.
    (path / "part-damaged.parquet").write_bytes(b"not a table")
    assert areas() == ["east"]
    lookup_after = RefreshingLookup(lambda: spark.read.parquet(str(tmp_path / "missing")), interval_seconds=0)
    assert not lookup_after.refresh()


def test_jobs_fail_on_a_lookup_that_was_never_filled(spark, tmp_path):
    from eventflow.plans import scores
    from eventflow.sources.lookup import NoSnapshotError
    from eventflow.sources.tables import AREA_LOOKUP_SCHEMA, TOPIC_SCHEMA

    spark.createDataFrame([], AREA_LOOKUP_SCHEMA).write.parquet(str(tmp_path / "area_lookup.parquet"))
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(str(tmp_path / "score_messages.parquet"))
    for job in (scores.dimension_snapshot, scores.enrich_area, scores.etl_enrich_json):
        with pytest.raises(NoSnapshotError):
            job(spark, str(tmp_path))


def test_published_results_are_replaced(spark, tmp_path):
    from eventflow.plans.visitors import read_window_counts, store_window_counts
    from eventflow.sinks.tables import replace_table

    for _ in range(2):
        replace_table(spark.range(5), str(tmp_path / "result"))
        counts = spark.sql("select timestamp_seconds(3600 * id) window_end, id uv, 0 update_order from range(1, 4)")
        store_window_counts(spark, counts, str(tmp_path / "counts"))
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
    assert sorted(r.uv for r in read_window_counts(spark, str(tmp_path / "counts")).collect()) == [1, 2, 3]


def test_command_line_runs_a_job(spark, small_dir, tmp_path):
    from eventflow.__main__ import main
    from eventflow.plans import revenue

    main(["plans.revenue.daily_order_total", small_dir, str(tmp_path / "out")])
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.exceptAll(revenue.daily_order_total(spark, small_dir)).count() == 0
    assert written.count() == revenue.daily_order_total(spark, small_dir).count()


def test_upsert_replaces_updated_keys_and_keeps_the_rest(spark, tmp_path):
    from eventflow.sinks.tables import upsert_rows

    path = str(tmp_path / "table")
    first = spark.createDataFrame([(1, 10, 0), (2, 20, 0), (3, 30, 1)], "k long, v long, part long")
    upsert_rows(spark, first, path, ["k"], "part")
    upsert_rows(spark, spark.createDataFrame([(2, 21, 0), (4, 40, 2)], "k long, v long, part long"), path, ["k"], "part")
    upsert_rows(spark, spark.createDataFrame([(2, 21, 0), (4, 40, 2)], "k long, v long, part long"), path, ["k"], "part")
    got = sorted((r.k, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, 10), (2, 21), (3, 30), (4, 40)]
