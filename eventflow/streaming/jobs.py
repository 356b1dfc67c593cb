"""Streaming forms of the jobs.

Every ``start_*`` function takes a streaming DataFrame of raw records (as
read from files or a topic), wires the same operators as the batch jobs,
and starts a query writing to a folder with its own checkpoint, so a
restart resumes exactly where the last committed micro-batch ended.

Sinks are chosen by output mode:

* append mode (windows emitted once the watermark closes them) goes to a
  file sink, whose commit log makes output exactly-once;
* update mode (changed aggregates each micro-batch) goes through
  ``foreachBatch`` into a table keyed by batch id: rewriting a batch replaces
  it, and readers take the latest row per key (``read_latest``).
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions import utc_text, visitor_slot
from eventflow.functions.time import MICROS
from eventflow.operators import enrich, fraud, ingest, traffic, visitors, words
from eventflow.operators.windows import top_n
from eventflow.sinks.grouped import deliver_in_groups
from eventflow.sinks.tables import append_batch
from eventflow.sources.kafka import encode_records
from eventflow.sources.lookup import RefreshingLookup
from eventflow.streaming import carried
from eventflow.streaming.carried import start_with_carry
from eventflow.streaming.logins import login_warnings

log = logging.getLogger(__name__)

WATERMARK_DELAY = "10 seconds"
LOGIN_WATERMARK_DELAY = "1 minute"
ARCHIVE_TRIGGER = "5 seconds"
ETL_TRIGGER = "60 seconds"
WRITE_ATTEMPTS = 5
WRITE_WAIT_SECONDS = 2.0

#: Writes keyless records (``key, value``) of one batch to a topic: records, topic, batch id.
TopicWriter = Callable[[DataFrame, str, int], None]

ELEMENT_SCHEMA = "kafka_partition int, kafka_offset bigint, element_index int, value string, batch_id bigint"
TAGGED_SCHEMA = ("file_name string, line_no bigint, user_id bigint, ad_id bigint, province string, "
                 "ts timestamp, day date, click_no bigint, status string")


def _file_sink(df: DataFrame, output: str, checkpoint: str, trigger: dict, partition_by=()) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(output)


def _batch_sink(df: DataFrame, output: str, checkpoint: str, trigger: dict, mode: str = "update",
                transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch(transform(batch) if transform else batch, output, batch_id)

    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .trigger(**trigger).foreachBatch(write).start())


def start_page_views(lines: DataFrame, output: str, checkpoint: str, trigger: dict,
                     delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Page views (behaviour exactly P) per hour, each hour emitted when the watermark closes it."""
    rows = ingest.accepted(ingest.rejecting_ahead(ingest.parse_user_behavior(lines)), ingest.USER_BEHAVIOR_COLUMNS)
    counts = (visitors.filter_behavior(rows, ignore_case=False).withWatermark("ts", delay)
              .groupBy(F.window("ts", "1 hour")).agg(F.count(F.lit(1)).alias("views"))
              .select(F.col("window.end").alias("window_end"), "views"))
    return _file_sink(counts, output, checkpoint, trigger)


def start_unique_visitors(lines: DataFrame, output: str, checkpoint: str, trigger: dict,
                          delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Exact visitors per hour: users deduplicated per window in state, then counted."""
    rows = visitors.filter_behavior(ingest.accepted(ingest.rejecting_ahead(ingest.parse_user_behavior(lines)),
                                                    ingest.USER_BEHAVIOR_COLUMNS))
    counts = (rows.withWatermark("ts", delay).select(F.window("ts", "1 hour").alias("window"), "user_id")
              .dropDuplicates(["window", "user_id"])
              .groupBy("window").agg(F.count(F.lit(1)).alias("uv"))
              .select(F.col("window.end").alias("window_end"), "uv"))
    return _file_sink(counts, output, checkpoint, trigger)


def start_visitor_slots(lines: DataFrame, output: str, checkpoint: str, trigger: dict,
                        delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Slot bitmaps per hour held in state; each micro-batch upserts the changed counts.

    The state of a window is a set of fixed-size bitmaps (32,768 slots each),
    so it is bounded by the slot space, not by the number of rows.
    """
    rows = visitors.filter_behavior(ingest.accepted(ingest.rejecting_ahead(ingest.parse_user_behavior(lines)),
                                                    ingest.USER_BEHAVIOR_COLUMNS))
    position = visitor_slot("user_id") + 1
    bitmaps = (rows.withWatermark("ts", delay)
               .groupBy(F.window("ts", "1 hour").alias("window"), F.bitmap_bucket_number(position).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits")))
    return _batch_sink(bitmaps, output, checkpoint, trigger, transform=lambda b: b.select(
        F.col("window.end").alias("window_end"), "bucket", F.bitmap_count("bits").alias("slots")))


def read_visitor_slots(latest: DataFrame) -> DataFrame:
    """Hour counts from the latest bitmap counts per (window, bucket)."""
    return latest.groupBy("window_end").agg(F.sum("slots").cast("bigint").alias("uv"))


def watermarked_counts(rows: DataFrame, ts_col: str, size: str, slide: str | None, keys: list[str],
                       delay: str = WATERMARK_DELAY, count_col: str = "count") -> DataFrame:
    """Rows per event-time window and keys, with a watermark.

    The watermark is the greatest event time seen minus ``delay``. A window
    is emitted (append mode) once the watermark passes its end, and rows
    arriving for windows already closed are dropped.
    """
    return (rows.withWatermark(ts_col, delay)
            .groupBy(F.window(ts_col, size, slide or size), *keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("window.end").alias("window_end"), *keys, count_col))


def start_url_views(lines: DataFrame, output: str, checkpoint: str, trigger: dict,
                    delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Hits per URL in 10 s windows sliding by 5 s; rows for closed windows are dropped."""
    hits = ingest.accepted(ingest.rejecting_ahead(ingest.parse_access_log(lines)), ingest.ACCESS_LOG_COLUMNS)
    views = watermarked_counts(hits, "ts", f"{traffic.URL_WINDOW_SECONDS} seconds",
                               f"{traffic.URL_SLIDE_SECONDS} seconds", ["url"], delay, "views")
    return _file_sink(views, output, checkpoint, trigger)


def start_top_pages(lines: DataFrame, output: str, checkpoint: str, trigger: dict,
                    delay: str = WATERMARK_DELAY, n: int = traffic.TOP_PAGES) -> StreamingQuery:
    """Top URLs per sliding window, ranked once the window closes.

    URL counts are emitted in append mode, so all rows of a window arrive in
    the same micro-batch; each batch ranks its windows with the batch top-n.
    """
    hits = ingest.accepted(ingest.rejecting_ahead(ingest.parse_access_log(lines)), ingest.ACCESS_LOG_COLUMNS)
    views = (hits.withWatermark("ts", delay)
             .groupBy(F.window("ts", f"{traffic.URL_WINDOW_SECONDS} seconds",
                               f"{traffic.URL_SLIDE_SECONDS} seconds"), "url")
             .agg(F.count(F.lit(1)).alias("views"))
             .select(F.col("window.end").alias("window_end"), "url", "views"))
    return _batch_sink(views, output, checkpoint, trigger, mode="append",
                       transform=lambda b: top_n(b, ["window_end"], [F.col("views").desc(), F.col("url")], n))


def start_word_count(messages: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Running count per word; every micro-batch stores the new counts of the words it touched."""
    counts = words.word_count(words.tokenize(messages))
    return _batch_sink(counts, output, checkpoint, trigger)


def start_running_sum(values: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keyed running sums each key's sum carried from batch to batch."""
    return start_with_carry(values, carried.sums, output, checkpoint, trigger)


def start_running_concat(values: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Each key's values so far as text after every row, the text carried from batch to batch."""
    return start_with_carry(values, carried.texts, output, checkpoint, trigger, options=carried.GROWING_TEXTS)


def start_run_averages(values: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Averages of complete runs of three values per key, the open run carried from batch to batch."""
    return start_with_carry(values, carried.run_averages, output, checkpoint, trigger)


def start_running_word_count(messages: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Each token occurrence with its word's count so far, the counts carried on."""
    return start_with_carry(words.tokenize(messages), carried.word_counts, output, checkpoint, trigger)


def start_daily_revenue(lines: DataFrame, output: str, checkpoint: str, trigger: dict,
                        delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Each UTC+8 day's total, updated as order lines arrive."""
    orders = ingest.accepted(ingest.rejecting_ahead(ingest.parse_order_amounts(lines)), ingest.ORDER_AMOUNT_COLUMNS)
    totals = (orders.withWatermark("ts", delay)
              .groupBy(F.window("ts", "1 day", "1 day", "16 hours"))
              .agg(F.sum("amount").cast("decimal(18,2)").alias("total")))
    local_day = F.date_from_unix_date(
        ((F.unix_micros("window.start") + F.lit(8 * 3600 * MICROS)) / F.lit(86_400 * MICROS)).cast("int"))
    return _batch_sink(totals, output, checkpoint, trigger,
                       transform=lambda b: b.select(local_day.alias("day"), "total"))


def start_click_tagging(lines: DataFrame, output: str, checkpoint: str, trigger: dict, cap: int = fraud.CLICK_CAP,
                        then: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Clicks tagged pass, alert or drop by the daily cap, with each day's counts carried on."""
    clicks = ingest.accepted(ingest.parse_ad_clicks(lines), ingest.AD_CLICK_COLUMNS)
    return start_with_carry(clicks, carried.tagged_clicks(cap), output, checkpoint, trigger, then)


def read_province_counts(spark: SparkSession, stored: str) -> DataFrame:
    """Passed clicks per province and sliding hour, added up over all batches stored by :func:`start_ad_job`."""
    additions = spark.read.schema("window_end timestamp, province string, clicks bigint, batch_id bigint").parquet(stored)
    return additions.groupBy("window_end", "province").agg(F.sum("clicks").cast("bigint").alias("clicks"))


def start_login_warnings(log: DataFrame, output: str, checkpoint: str, trigger: dict,
                         delay: str = LOGIN_WATERMARK_DELAY) -> StreamingQuery:
    """Consecutive-failure warnings; each user's events wait until the watermark passes."""
    parsed = ingest.rejecting_ahead(ingest.parse_logins(log), F.col("received_at"))
    return _file_sink(login_warnings(ingest.accepted(parsed, [*ingest.LOGIN_COLUMNS, "raw"]), delay), output, checkpoint, trigger)


def start_processing_time_words(messages: DataFrame, output: str, checkpoint: str, trigger: dict,
                                size: str = "10 seconds", slide: str = "5 seconds") -> StreamingQuery:
    """Word counts per sliding window of processing time (no event time set).

    Every row of a micro-batch is stamped with the same processing time.
    """
    tokens = words.tokenize(messages).withColumn("processed_at", F.current_timestamp())
    counts = (tokens.groupBy(F.window("processed_at", size, slide), F.col("token").alias("item"))
              .agg(F.count(F.lit(1)).alias("total")))
    return _batch_sink(counts, output, checkpoint, trigger, transform=lambda b: b.select(
        F.col("window.end").alias("window_end"), F.lit("word_lines").alias("source"), "item", "total"))


def start_processing_time_sums(values: DataFrame, output: str, checkpoint: str, trigger: dict,
                               size: str = "2 seconds") -> StreamingQuery:
    """Sum of all values per tumbling window of processing time."""
    sums = (values.withColumn("processed_at", F.current_timestamp())
            .groupBy(F.window("processed_at", size)).agg(F.sum("value").alias("total")))
    return _batch_sink(sums, output, checkpoint, trigger, transform=lambda b: b.select(
        F.col("window.end").alias("window_end"), F.lit("keyed_values").alias("source"),
        F.lit(None).cast("string").alias("item"), "total"))


def start_archive(messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                  lines_per_file: int | None = None) -> StreamingQuery:
    """Message values unchanged as UTF-8 text lines in hourly folders of small files.

    The folder is the UTC hour of the message's own time, so reruns agree.
    Files are rolled by time: every micro-batch (a checkpoint every 5 s by
    default) starts new ones. ``lines_per_file`` limits their length too.
    """
    trigger = trigger or {"processingTime": ARCHIVE_TRIGGER}
    lines = messages.select(F.col("value"), utc_text(F.col("kafka_ts"), "yyyy-MM-dd--HH").alias("bucket"))
    return (lines.writeStream.format("text").outputMode("append").partitionBy("bucket")
            .option("maxRecordsPerFile", lines_per_file or 0).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start(output))


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """The archived lines: ``bucket, line``."""
    return (spark.read.schema("value string, bucket string").option("lineSep", "\n").text(output)
            .select("bucket", F.col("value").alias("line")))


def start_enrichment(messages: DataFrame, lookup: RefreshingLookup, output: str, checkpoint: str,
                     trigger: dict | None = None, rejects: str | None = None,
                     publish: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """The ETL job: flatten, stamp with dt and the area of the current lookup, store.

    ``lookup`` yields the latest ``snapshot_at, area, countries`` rows and is
    loaded before the first message is processed. Each micro-batch writes its
    elements (and rejected messages) under its batch id, so a batch replayed
    after a restart replaces its own output and nothing is lost or repeated.
    By default a micro-batch (and checkpoint) runs every 60 s. ``publish``
    also hands each batch's elements to an output such as a topic
    (``sources.kafka.write_topic_batch``), read back from the stored batch.
    """
    trigger = trigger or {"processingTime": ETL_TRIGGER}
    lookup.current()

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = enrich.parse_messages(batch)
        country_map = enrich.invert_dimension(lookup.current()).select("country", "area")
        append_batch(enrich.enriched_elements(parsed, country_map), output, batch_id)
        if publish:
            stored = batch.sparkSession.read.schema(ELEMENT_SCHEMA).parquet(output).where(F.col("batch_id") == batch_id)
            publish(stored.drop("batch_id"), batch_id)
        if rejects:
            append_batch(ingest.rejected(parsed, "score_messages", ingest.topic_locator()), rejects, batch_id)

    return (messages.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
            .foreachBatch(write).start())


def start_grouped_delivery(rows: DataFrame, target: str, checkpoint: str, trigger: dict,
                           threshold: int = 2) -> StreamingQuery:
    """Deliver each micro-batch to the folder ``target`` in groups of ``threshold``.

    The last, smaller group of every partition of every micro-batch is
    flushed with it, so rows are never held back between batches.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        deliver_in_groups(batch, target, threshold, batch_id)

    return (rows.writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
            .foreachBatch(deliver).start())


def start_ad_job(lines: DataFrame, output_dir: str, checkpoint: str, trigger: dict,
                 cap: int = fraud.CLICK_CAP) -> StreamingQuery:
    """The whole ad job as one stream: ``tagged`` clicks, ``alerts`` and ``province_counts`` under ``output_dir``.

    Each micro-batch adds the windows of its own passed clicks, stored by batch
    id; the count of a window is the sum over all batches, so late clicks still
    count and no watermark is needed.
    """
    def write(tagged: DataFrame, batch_id: int) -> None:
        append_batch(fraud.passed_clicks_by_province(tagged), f"{output_dir}/province_counts", batch_id)
        append_batch(fraud.blacklist_alerts(tagged, cap), f"{output_dir}/alerts", batch_id)

    return start_click_tagging(lines, f"{output_dir}/tagged", checkpoint, trigger, cap, write)


def start_topic_etl(messages: DataFrame, lookup: RefreshingLookup, topic: str, write: TopicWriter, output: str,
                    checkpoint: str, trigger: dict | None = None, rejects: str | None = None,
                    attempts: int = WRITE_ATTEMPTS, wait_seconds: float = WRITE_WAIT_SECONDS) -> StreamingQuery:
    """The ETL job with its elements published to the topic named ``topic``, at least once each.

    ``write`` takes a batch's keyless records, the topic and the batch id, such
    as :func:`eventflow.sources.kafka.topic_writer`. A write that fails is tried
    again with the whole batch. After the last attempt the stream fails, and
    starts from that batch when it is run again.
    """
    def publish(rows: DataFrame, batch_id: int) -> None:
        records = encode_records(rows)
        for attempt in range(1, attempts + 1):
            try:
                write(records, topic, batch_id)
                return
            except Exception:
                if attempt == attempts:
                    raise
                log.warning("batch %s could not be written to %s, attempt %s", batch_id, topic, attempt, exc_info=True)
                time.sleep(wait_seconds)

    return start_enrichment(messages, lookup, output, checkpoint, trigger, rejects, publish)
