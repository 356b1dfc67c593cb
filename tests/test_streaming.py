"""Streaming jobs over inputs split into several files: stream equals batch.

Each test writes a table as several Parquet files ordered by time, so the
stream runs one file per micro-batch and state must carry across batches.
"""

from __future__ import annotations

import time
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.operators import fraud, ingest, running, words
from eventflow.sinks.tables import read_latest
from eventflow.sources.tables import TABLE_SCHEMAS, read_table
from eventflow.streaming import jobs

DRAIN = {"availableNow": True}


def split_table(df, folder, parts, order):
    """Write ``parts`` files holding consecutive ranges of ``order``, oldest range first.

    A file stream takes files in modification order, so the files are
    written one after another.
    """
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    for part in range(1, parts + 1):
        (ranked.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("append").parquet(str(folder)))
        time.sleep(0.05)


def stream_of(spark, folder, name):
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(str(folder))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def stored(spark, folder):
    """The rows that a stream stored by batch id."""
    return spark.read.parquet(str(folder)).drop("batch_id")


def test_word_count_stream_equals_batch(spark, small_dir, tmp_path):
    messages = read_table(spark, small_dir, "word_lines")
    split_table(messages, tmp_path / "in", 3, "kafka_ts")
    query = jobs.start_word_count(stream_of(spark, tmp_path / "in", "word_lines"), str(tmp_path / "out"),
                                  str(tmp_path / "cp"), DRAIN)
    query.awaitTermination()
    got = read_latest(spark, str(tmp_path / "out"), ["word"], "word string, count bigint")
    assert rows(got) == rows(words.word_count(words.tokenize(messages)))


def test_click_cap_stream_equals_batch(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "ad_click_log")
    clicks = ingest.accepted(ingest.parse_ad_clicks(lines), ingest.AD_CLICK_COLUMNS)
    # Lines re-ordered by their own click time, so no click is late for the watermark.
    # The extra ts column in the files is not part of the stream's schema.
    ordered = clicks.select("file_name", "line_no", "ts").join(lines, ["file_name", "line_no"])
    split_table(ordered, tmp_path / "in", 4, "ts")
    query = jobs.start_click_tagging(stream_of(spark, tmp_path / "in", "ad_click_log"), str(tmp_path / "out"),
                                     str(tmp_path / "cp"), DRAIN, cap=2)
    query.awaitTermination()
    cols = ["file_name", "line_no", "click_no", "status"]
    got = spark.read.parquet(str(tmp_path / "out")).select(*cols)
    want = fraud.tag_clicks(clicks, cap=2).select(*cols)
    assert rows(got) == rows(want)


def test_login_stream_finds_batch_pairs(spark, tmp_path):
    # Made-up login shipments: user 1 fails at 0, 1, 2; user 2 has a success between fails.
    base = 1_700_000_000
    events = [(1, "fail", 0), (1, "fail", 1), (1, "fail", 2), (2, "fail", 0), (2, "success", 1), (2, "fail", 2),
              (3, "fail", 500), (3, "fail", 501), (9, "success", 5000)]
    data = [(F.lit(None), "h", f"{u},10.0.0.1,{o},{base + s}") for u, o, s in events]
    df = spark.createDataFrame([(base + s + 1, "auth-01", line) for (_, _, line), (_, _, s) in zip(data, events)],
                               "received_secs long, host string, line string")
    df = df.select(F.timestamp_seconds("received_secs").alias("received_at"), "host", "line")
    split_table(df, tmp_path / "in", 3, "received_at")
    query = jobs.start_login_warnings(stream_of(spark, tmp_path / "in", "login_log"), str(tmp_path / "out"),
                                      str(tmp_path / "cp"), DRAIN, delay="10 seconds")
    query.awaitTermination()
    got = sorted((r.user_id, r.first_fail_time - base, r.last_fail_time - base)
                 for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [(1, 0, 1), (1, 1, 2), (3, 500, 501)]


def test_keyed_value_streams_equal_batch(spark, small_dir, tmp_path):
    values = read_table(spark, small_dir, "keyed_values")
    split_table(values, tmp_path / "in", 4, "seq")
    stream = stream_of(spark, tmp_path / "in", "keyed_values")
    concat = jobs.start_running_concat(stream, str(tmp_path / "c"), str(tmp_path / "cc"), DRAIN)
    concat.awaitTermination()
    averages = jobs.start_run_averages(stream_of(spark, tmp_path / "in", "keyed_values"), str(tmp_path / "a"),
                                       str(tmp_path / "ac"), DRAIN)
    averages.awaitTermination()
    want_concat = running.running_concat(values, "key", "seq", "value").select("seq", "key", "contents")
    assert rows(stored(spark, tmp_path / "c")) == rows(want_concat)
    got_avg = stored(spark, tmp_path / "a")
    assert rows(got_avg) == rows(running.count_window_average(values, "key", "seq", "value"))


def test_growing_texts_are_stored_once(spark, tmp_path):
    values = spark.range(6000).selectExpr("id as seq", "1L as key", "hash(id) as value", "timestamp_seconds(id) as arrived_at")
    values = values.withColumn("value", values["value"].cast("bigint"))
    split_table(values, tmp_path / "in", 2, "seq")
    query = jobs.start_running_concat(stream_of(spark, tmp_path / "in", "keyed_values"), str(tmp_path / "out"),
                                      str(tmp_path / "cp"), DRAIN)
    query.awaitTermination()
    texts = stored(spark, tmp_path / "out")
    size = texts.selectExpr("sum(octet_length(contents)) as n").first().n
    assert texts.count() == 6000 and size > 200_000_000
    assert sum(f.stat().st_size for f in (tmp_path / "out").rglob("*.parquet")) < size / 50


def test_running_word_count_stream_equals_batch(spark, small_dir, tmp_path):
    messages = read_table(spark, small_dir, "word_lines")
    split_table(messages, tmp_path / "in", 3, "kafka_ts")
    query = jobs.start_running_word_count(stream_of(spark, tmp_path / "in", "word_lines"), str(tmp_path / "out"),
                                          str(tmp_path / "cp"), DRAIN)
    query.awaitTermination()
    want = words.running_word_count(words.tokenize(messages))
    assert rows(stored(spark, tmp_path / "out")) == rows(want)


def test_grouped_delivery_of_a_stream(spark, small_dir, tmp_path):
    from eventflow.sinks.grouped import read_delivered

    values = read_table(spark, small_dir, "keyed_values")
    split_table(values, tmp_path / "in", 3, "seq")
    target = str(tmp_path / "target")
    stream = stream_of(spark, tmp_path / "in", "keyed_values").select("seq", "key", "value")
    jobs.start_grouped_delivery(stream, target, str(tmp_path / "cp"), DRAIN, threshold=2).awaitTermination()
    delivered = read_delivered(spark, target, "seq bigint, key bigint, value bigint")
    assert delivered.count() == values.count()
    assert delivered.select("seq").distinct().count() == values.count()
    per_group = delivered.withColumn("f", F.input_file_name()).groupBy("f", "group_id").count()
    assert per_group.agg(F.max("count")).first()[0] <= 2


def test_repeated_delivery_replaces_the_first_attempt(spark, tmp_path):
    from eventflow.sinks.grouped import deliver_in_groups, read_delivered

    target = str(tmp_path / "target")
    deliver_in_groups(spark.range(20).repartition(5), target, 3, delivery=1)
    deliver_in_groups(spark.range(100, 104), target, 3, delivery=2)
    deliver_in_groups(spark.range(20).coalesce(1), target, 3, delivery=1)
    delivered = read_delivered(spark, target, "id bigint")
    assert sorted(r.id for r in delivered.collect()) == [*range(20), *range(100, 104)]
    assert delivered.groupBy("delivery", "group_id").count().agg(F.max("count")).first()[0] <= 3


def test_click_with_a_time_in_milliseconds_is_tagged_like_others(spark, tmp_path):
    # Made-up clicks; the third one's time is in milliseconds and so lies thousands of years ahead.
    times = [1_700_000_000, 1_700_000_001, 1_700_000_001_000, 1_700_000_002]
    lines = [("clicks", n, f"1,2,A,B,{t}") for n, t in enumerate(times)]
    (spark.createDataFrame(lines, "file_name string, line_no bigint, line string").coalesce(1)
     .write.parquet(str(tmp_path / "in")))
    jobs.start_click_tagging(stream_of(spark, tmp_path / "in", "ad_click_log"), str(tmp_path / "out"),
                             str(tmp_path / "cp"), DRAIN, cap=1).awaitTermination()
    got = stored(spark, tmp_path / "out").select("line_no", "click_no", "status")
    assert rows(got) == Counter([(0, 1, "pass"), (1, 2, "alert"), (2, 1, "pass"), (3, 3, "drop")])


def test_watermark_drops_rows_of_closed_windows(spark, tmp_path):
    # Batches of event times (seconds): the 51 arrives after the watermark
    # passed 100 and is dropped; the 101 still counts in its open window.
    batches = [[50, 150], [151], [152], [101, 51], [1000]]
    for i, times in enumerate(batches):
        (spark.createDataFrame([(t,) for t in times], "s long")
         .select(F.timestamp_seconds("s").alias("ts"), F.lit("k").alias("k"))
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "in")))
        time.sleep(0.05)
    stream = spark.readStream.schema("ts timestamp, k string").option("maxFilesPerTrigger", 1) \
        .parquet(str(tmp_path / "in"))
    counts = jobs.watermarked_counts(stream, "ts", "100 seconds", None, ["k"], delay="0 seconds")
    query = (counts.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "cp"))
             .trigger(availableNow=True).start(str(tmp_path / "out")))
    query.awaitTermination()
    got = {r.window_end: r["count"] for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert got[dt_utc(100)] == 1 and got[dt_utc(200)] == 4


def dt_utc(seconds):
    import datetime as dt

    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc).replace(tzinfo=None)


def test_ad_job_stream_equals_batch(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "ad_click_log")
    # Half of the made-up clicks are one bot's; another's time is in milliseconds, thousands of years ahead.
    start = 1_709_600_000
    bot = [("dt=2024-03-05/bot", n, f"1,2,A,B,{start + n // 9}") for n in range(lines.count())]
    bot.append(("dt=2024-03-05/bot", -1, f"5,5,A,B,{start}000"))
    lines = lines.unionByName(spark.createDataFrame(bot, lines.schema))
    clicks = ingest.accepted(ingest.parse_ad_clicks(lines), ingest.AD_CLICK_COLUMNS)
    ordered = clicks.select("file_name", "line_no", "ts").join(lines, ["file_name", "line_no"])
    split_table(ordered.select(*lines.columns, F.least("ts", F.timestamp_seconds(F.lit(start))).alias("ts")),
                tmp_path / "in", 3, ["ts", "line_no"])
    jobs.start_ad_job(stream_of(spark, tmp_path / "in", "ad_click_log"), str(tmp_path / "job"), str(tmp_path / "cp"),
                      DRAIN, cap=5).awaitTermination()
    tagged = fraud.tag_clicks(clicks, cap=5)
    statuses = stored(spark, tmp_path / "job" / "tagged")
    assert statuses.count() == tagged.count()
    assert rows(statuses.groupBy("status").count()) == rows(tagged.groupBy("status").count())
    found = jobs.read_province_counts(spark, str(tmp_path / "job" / "province_counts"))
    bot_windows = found.where("province = 'A'")
    assert bot_windows.agg(F.max("clicks")).first()[0] == 5
    assert stored(spark, tmp_path / "job" / "alerts").count() == tagged.where("status = 'alert'").count()


def stop_after(query, batches):
    while (query.lastProgress is None or query.lastProgress["batchId"] < batches - 1
           or query.status["isTriggerActive"]):
        assert query.exception() is None
        time.sleep(0.05)
    query.stop()


def test_processing_time_windows_keep_every_row(spark, small_dir, tmp_path):
    messages = read_table(spark, small_dir, "word_lines")
    values = read_table(spark, small_dir, "keyed_values")
    split_table(messages, tmp_path / "words", 2, "kafka_ts")
    split_table(values, tmp_path / "values", 2, "seq")
    jobs.start_processing_time_words(stream_of(spark, tmp_path / "words", "word_lines"), str(tmp_path / "w"),
                                     str(tmp_path / "wc"), DRAIN).awaitTermination()
    jobs.start_processing_time_sums(stream_of(spark, tmp_path / "values", "keyed_values"), str(tmp_path / "s"),
                                    str(tmp_path / "sc"), DRAIN).awaitTermination()
    schema = "window_end timestamp, source string, item string, total bigint"
    word_totals = read_latest(spark, str(tmp_path / "w"), ["window_end", "source", "item"], schema)
    # Each token lies in two 10 s windows sliding by 5 s of its processing time.
    assert word_totals.agg(F.sum("total")).first()[0] == 2 * words.tokenize(messages).count()
    sums = read_latest(spark, str(tmp_path / "s"), ["window_end", "source", "item"], schema)
    assert sums.agg(F.sum("total")).first()[0] == values.agg(F.sum("value")).first()[0]


def test_top_pages_stream_equals_batch_for_closed_windows(spark, small_dir, tmp_path):
    from eventflow.operators import traffic

    lines = read_table(spark, small_dir, "access_log")
    hits = ingest.accepted(ingest.parse_access_log(lines), ingest.ACCESS_LOG_COLUMNS)
    # Lines re-ordered by their own hit time, so no hit is late for the watermark.
    ordered = hits.select("file_name", "line_no", "ts").join(lines, ["file_name", "line_no"])
    split_table(ordered, tmp_path / "in", 4, "ts")
    jobs.start_top_pages(stream_of(spark, tmp_path / "in", "access_log"), str(tmp_path / "out"),
                         str(tmp_path / "cp"), DRAIN).awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).drop("batch_id")
    last_closed = got.agg(F.max("window_end")).first()[0]
    want = traffic.top_pages(traffic.url_views_sliding(hits)).where(F.col("window_end") <= F.lit(last_closed))
    assert got.count() > 0
    assert rows(got) == rows(want)


def test_visitor_streams_equal_batch_for_closed_windows(spark, small_dir, tmp_path):
    from eventflow.operators import visitors

    lines = read_table(spark, small_dir, "behavior_log")
    rows_ = ingest.accepted(ingest.parse_user_behavior(lines), ingest.USER_BEHAVIOR_COLUMNS)
    # Lines re-ordered by their own event time, so no row is late for the watermark.
    ordered = rows_.select("file_name", "line_no", "ts").join(lines, ["file_name", "line_no"])
    split_table(ordered, tmp_path / "in", 4, "ts")

    def run(start, name):
        start(stream_of(spark, tmp_path / "in", "behavior_log"), str(tmp_path / name), str(tmp_path / f"{name}cp"),
              DRAIN).awaitTermination()
        return str(tmp_path / name)

    views = spark.read.parquet(run(jobs.start_page_views, "pv"))
    uv = spark.read.parquet(run(jobs.start_unique_visitors, "uv"))
    slots = jobs.read_visitor_slots(read_latest(spark, run(jobs.start_visitor_slots, "slots"),
                                                ["window_end", "bucket"],
                                                "window_end timestamp, bucket bigint, slots bigint"))
    last_closed = views.agg(F.max("window_end")).first()[0]
    closed = F.col("window_end") <= F.lit(last_closed)
    assert rows(views) == rows(visitors.page_views(rows_).where(closed))
    visits = visitors.filter_behavior(rows_)
    assert rows(uv) == rows(visitors.unique_visitors(visits).where(F.col("window_end") <= F.lit(
        uv.agg(F.max("window_end")).first()[0])))
    assert rows(slots) == rows(visitors.unique_slots(visits))


def test_daily_revenue_stream_equals_daily_totals(spark, small_dir, tmp_path):
    from eventflow.operators import revenue

    lines = read_table(spark, small_dir, "order_amount_log")
    orders = ingest.accepted(ingest.parse_order_amounts(lines), ingest.ORDER_AMOUNT_COLUMNS)
    # Lines re-ordered by their own order time, so no order is late for the watermark.
    ordered = orders.select("file_name", "line_no", "ts").join(lines, ["file_name", "line_no"])
    split_table(ordered, tmp_path / "in", 3, "ts")
    jobs.start_daily_revenue(stream_of(spark, tmp_path / "in", "order_amount_log"), str(tmp_path / "out"),
                             str(tmp_path / "cp"), DRAIN).awaitTermination()
    got = read_latest(spark, str(tmp_path / "out"), ["day"], "day date, total decimal(18,2)")
    assert rows(got) == rows(revenue.daily_order_total(orders))


def test_login_stream_equals_batch_before_the_watermark(spark, small_dir, tmp_path):
    from eventflow.operators import logins

    log = read_table(spark, small_dir, "login_log")
    parsed = ingest.parse_logins(log)
    events = ingest.accepted(parsed, [*ingest.LOGIN_COLUMNS, "raw"])
    # Rows re-ordered by their own event time, so no event is late for the watermark.
    ordered = events.select("received_at", "host", F.col("raw").alias("line"), "ts")
    split_table(ordered, tmp_path / "in", 4, "ts")
    jobs.start_login_warnings(stream_of(spark, tmp_path / "in", "login_log"), str(tmp_path / "out"),
                              str(tmp_path / "cp"), DRAIN, delay="10 seconds").awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    # Warnings come once the watermark has passed their ten seconds.
    horizon = (events.agg(F.max(F.unix_seconds("ts"))).first()[0] - 10) // 10 * 10
    want = logins.consecutive_failures(events)
    assert got.count() > 0
    assert rows(got.where(F.col("last_fail_time") < horizon)) == rows(want.where(F.col("last_fail_time") < horizon))
    assert not rows(got) - rows(want)


def test_province_stream_equals_batch(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "ad_click_log")
    clicks = ingest.accepted(ingest.parse_ad_clicks(lines), ingest.AD_CLICK_COLUMNS)
    ordered = clicks.select("file_name", "line_no", "ts").join(lines, ["file_name", "line_no"])
    split_table(ordered, tmp_path / "in", 3, "ts")
    jobs.start_ad_job(stream_of(spark, tmp_path / "in", "ad_click_log"), str(tmp_path / "job"), str(tmp_path / "cp"),
                      DRAIN, cap=2).awaitTermination()
    got = jobs.read_province_counts(spark, str(tmp_path / "job" / "province_counts"))
    assert rows(got) == rows(fraud.passed_clicks_by_province(fraud.tag_clicks(clicks, cap=2)))


def test_enrichment_refuses_to_start_without_a_lookup(spark, small_dir, tmp_path):
    import pytest

    from eventflow.sources.lookup import NoSnapshotError, RefreshingLookup

    empty = RefreshingLookup(lambda: spark.createDataFrame([], "snapshot_at timestamp, area string, countries string"))
    split_table(read_table(spark, small_dir, "score_messages"), tmp_path / "in", 1, "kafka_ts")
    with pytest.raises(NoSnapshotError):
        jobs.start_enrichment(stream_of(spark, tmp_path / "in", "score_messages"), empty, str(tmp_path / "out"),
                              str(tmp_path / "cp"), DRAIN)


def test_a_time_in_milliseconds_changes_no_other_window(spark, tmp_path):
    # Made-up replay of old lines; the second file has one time in milliseconds.
    start = 1_709_596_800
    files = [[start + 60, start + 3700], [(start + 3800) * 1000, start + 3900], [start + 7300], [start + 11_000], [start + 20_000]]
    for n, times in enumerate(files):
        lines = [(f"dt=2024-03-05/{n}", k, f"{k},1,1,P,{t},s") for k, t in enumerate(times)]
        (spark.createDataFrame(lines, "file_name string, line_no bigint, line string").coalesce(1)
         .write.mode("append").parquet(str(tmp_path / "in")))
        time.sleep(0.05)
    jobs.start_page_views(stream_of(spark, tmp_path / "in", "behavior_log"), str(tmp_path / "out"), str(tmp_path / "cp"),
                          DRAIN).awaitTermination()
    found = spark.read.parquet(str(tmp_path / "out")).orderBy("window_end").collect()
    assert [r["views"] for r in found] == [1, 2, 1, 1]


def test_topic_gets_every_record_when_writes_fail_partway(spark, small_dir, tmp_path):
    import json

    import pytest

    from eventflow.plans import scores
    from eventflow.plans.streams import latest_lookup_reader
    from eventflow.sources.lookup import RefreshingLookup

    split_table(read_table(spark, small_dir, "score_messages"), tmp_path / "in", 3, "kafka_ts")
    lookup = RefreshingLookup(latest_lookup_reader(spark, small_dir))
    topic, attempts = {}, []

    def write(records, name, batch_id):
        rows_ = [json.loads(r["value"].decode()) for r in records.collect()]
        attempts.append(batch_id)
        topic.setdefault((name, batch_id), []).append(rows_[:len(rows_) // 2])
        if attempts.count(batch_id) <= (4 if batch_id == 1 else 1):
            raise OSError("the broker went away")  # half of the batch has arrived
        topic[name, batch_id][-1] = rows_

    def start():
        return jobs.start_topic_etl(stream_of(spark, tmp_path / "in", "score_messages"), lookup, "scores-out", write,
                                    str(tmp_path / "out"), str(tmp_path / "cp"), DRAIN, attempts=3, wait_seconds=0)

    with pytest.raises(Exception, match="the broker went away"):
        start().awaitTermination()
    start().awaitTermination()
    assert len(topic) == 3 and {name for name, _ in topic} == {"scores-out"} and attempts.count(1) == 5
    got = Counter(json.dumps(value, sort_keys=True) for tries in topic.values() for value in tries[-1])
    assert got == Counter(json.dumps(json.loads(r["value"]), sort_keys=True)
                          for r in scores.etl_enrich_json(spark, small_dir).collect())
