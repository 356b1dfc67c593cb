"""Streaming jobs run over the landed tables read as streams.

Each function starts the stream over a table's Parquet file(s), lets it
drain what is there (``availableNow``), and reads back what the sink holds.
Outputs and checkpoints go to new folders under the session's checkpoint
root. Append-mode jobs emit a window only once the watermark has passed
it, so windows still open at the end of the input are not in the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import enrich
from eventflow.session import new_work_dir
from eventflow.sinks.tables import append_batch, read_latest
from eventflow.sources.lookup import RefreshingLookup
from eventflow.sources.tables import read_table, read_table_stream, table_path
from eventflow.streaming import jobs

DRAIN = {"availableNow": True}


def _run(start, spark: SparkSession, name: str, *streams) -> str:
    work = new_work_dir(spark, name)
    query = start(*streams, f"{work}/out", f"{work}/checkpoint", DRAIN)
    query.awaitTermination()
    return f"{work}/out"


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # A file stream lists a folder or a glob; the glob matches the table's file
    # as well as a folder of part files of that name.
    return read_table_stream(spark, table_path(tables_dir, name) + "*", name)


def _read_batches(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """All rows that a stream stored by batch id."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(output).drop("batch_id")


def page_views_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page views from the behaviour log read as a stream."""
    out = _run(jobs.start_page_views, spark, "page_views", _stream(spark, tables_dir, "behavior_log"))
    return spark.read.schema("window_end timestamp, views bigint").parquet(out)


def unique_visitors_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact hourly visitors from the behaviour log read as a stream."""
    out = _run(jobs.start_unique_visitors, spark, "unique_visitors", _stream(spark, tables_dir, "behavior_log"))
    return spark.read.schema("window_end timestamp, uv bigint").parquet(out)


def unique_visitors_bitmap_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly visitor slots held as bitmaps in state, upserted each micro-batch."""
    out = _run(jobs.start_visitor_slots, spark, "visitor_slots", _stream(spark, tables_dir, "behavior_log"))
    latest = read_latest(spark, out, ["window_end", "bucket"], "window_end timestamp, bucket bigint, slots bigint")
    return jobs.read_visitor_slots(latest)


def event_time_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """URL views per sliding window with a 10 s watermark; late rows of closed windows dropped."""
    out = _run(jobs.start_url_views, spark, "url_views", _stream(spark, tables_dir, "access_log"))
    return spark.read.schema("window_end timestamp, url string, views bigint").parquet(out)


def top_pages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three URLs of each sliding window, ranked when the window closes."""
    out = _run(jobs.start_top_pages, spark, "top_pages", _stream(spark, tables_dir, "access_log"))
    return (spark.read.schema("window_end timestamp, url string, views bigint, rnk bigint, batch_id bigint")
            .parquet(out).drop("batch_id"))


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final running count per word from the message stream."""
    out = _run(jobs.start_word_count, spark, "word_count", _stream(spark, tables_dir, "word_lines"))
    return read_latest(spark, out, ["word"], "word string, count bigint")


def running_sum_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed running sums with each key's sum held in state across micro-batches."""
    out = _run(jobs.start_running_sum, spark, "running_sum", _stream(spark, tables_dir, "keyed_values"))
    return _read_batches(spark, out, "seq bigint, key bigint, running_sum bigint")


def running_concat_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running value texts per key from keyed_values read as a stream."""
    out = _run(jobs.start_running_concat, spark, "running_concat", _stream(spark, tables_dir, "keyed_values"))
    return _read_batches(spark, out, "seq bigint, key bigint, contents string")


def count_window_avg_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Averages of complete runs of three values per key from keyed_values read as a stream."""
    out = _run(jobs.start_run_averages, spark, "run_averages", _stream(spark, tables_dir, "keyed_values"))
    return _read_batches(spark, out, "key bigint, run_no bigint, last_seq bigint, avg double")


def running_word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its word's count so far, from word_lines read as a stream."""
    out = _run(jobs.start_running_word_count, spark, "running_words", _stream(spark, tables_dir, "word_lines"))
    return _read_batches(spark, out, "kafka_partition int, kafka_offset bigint, pos int, word string, count bigint")


def running_daily_total_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each UTC+8 day's total as last updated by the order stream."""
    out = _run(jobs.start_daily_revenue, spark, "daily_revenue", _stream(spark, tables_dir, "order_amount_log"))
    return read_latest(spark, out, ["day"], "day date, total decimal(18,2)")


def click_cap_filter_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks tagged by the daily cap with per-user-and-ad counts in state."""
    out = _run(jobs.start_click_tagging, spark, "click_tags", _stream(spark, tables_dir, "ad_click_log"))
    return (_read_batches(spark, out, jobs.TAGGED_SCHEMA)
            .select("file_name", "line_no", "user_id", "ad_id", "day", "click_no", "status"))


def ad_click_fraud_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ad job as one stream; the province counts of its passed clicks."""
    out = _run(jobs.start_ad_job, spark, "ad_job", _stream(spark, tables_dir, "ad_click_log"))
    return jobs.read_province_counts(spark, f"{out}/province_counts")


def consecutive_login_failures_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login warnings from the login log read as a stream."""
    out = _run(jobs.start_login_warnings, spark, "login_warnings", _stream(spark, tables_dir, "login_log"))
    return spark.read.schema("user_id bigint, first_fail_time bigint, last_fail_time bigint, message string") \
        .parquet(out)


def processing_time_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and value sums per window of processing time."""
    word_out = _run(jobs.start_processing_time_words, spark, "processing_words", _stream(spark, tables_dir, "word_lines"))
    sum_out = _run(jobs.start_processing_time_sums, spark, "processing_sums", _stream(spark, tables_dir, "keyed_values"))
    schema = "window_end timestamp, source string, item string, total bigint"
    return (read_latest(spark, word_out, ["window_end", "source", "item"], schema)
            .unionByName(read_latest(spark, sum_out, ["window_end", "source", "item"], schema)))


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message values archived unchanged into hourly folders, read back."""
    out = _run(jobs.start_archive, spark, "archive", _stream(spark, tables_dir, "word_lines"))
    return jobs.read_archive(spark, out)


def latest_lookup_reader(spark: SparkSession, tables_dir: str):
    """Reads the latest snapshot of the area lookup table when called."""
    return lambda: enrich.latest_snapshot(read_table(spark, tables_dir, "area_lookup"))


def etl_enrich_json_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ETL job over the score messages read as a stream, output read back."""
    lookup = RefreshingLookup(latest_lookup_reader(spark, tables_dir))
    out = _run(lambda m, o, c, t: jobs.start_enrichment(m, lookup, o, c, t), spark, "etl",
               _stream(spark, tables_dir, "score_messages"))
    return (spark.read.schema("kafka_partition int, kafka_offset bigint, element_index int, value string, "
                              "batch_id bigint").parquet(out).drop("batch_id"))



def etl_to_topic(spark: SparkSession, tables_dir: str, topic: str = "enriched-scores") -> DataFrame:
    """The ETL job publishing to a topic that is kept as files here; the records of all batches, each as last written."""
    work = new_work_dir(spark, "topics")
    lookup = RefreshingLookup(latest_lookup_reader(spark, tables_dir))

    def write(records: DataFrame, name: str, batch_id: int) -> None:
        append_batch(records, f"{work}/{name}", batch_id)

    _run(lambda m, o, c, t: jobs.start_topic_etl(m, lookup, topic, write, o, c, t, f"{o}-rejected"), spark, "etl",
         _stream(spark, tables_dir, "score_messages"))
    return _read_batches(spark, f"{work}/{topic}", "key binary, value binary")
