"""Hourly visitor counts kept current, delivery by delivery, in one table that others read.

Besides the counts, the table keeps the visitor slots of every hour as bitmaps,
so that late rows of a later delivery can be added to an hour without reading
its earlier rows again. A run reads the lines of one delivery, rewrites the slots
of the hours it touches, and publishes the result as a new version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions import folder_of, visitor_slot
from eventflow.operators import ingest, visitors
from eventflow.operators.windows import with_window_end
from eventflow.session import new_work_dir
from eventflow.sinks.versions import latest_version, publish_version
from eventflow.sources.tables import read_table

COUNTS_SCHEMA = "window_end timestamp, uv bigint, slots_in string"
SLOTS_SCHEMA = "window_end timestamp, bucket bigint, bits binary"


def _counts(spark: SparkSession, location: str, version: dict) -> DataFrame:
    if not version:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{location}/{version['counts']}")


def read_visitor_counts(spark: SparkSession, location: str) -> DataFrame:
    """The current version of the table at ``location``: ``window_end, uv``."""
    return _counts(spark, location, latest_version(location)[1]).select("window_end", "uv")


def add_lines(spark: SparkSession, lines: DataFrame, delivery: str, location: str) -> bool:
    """Count the visitors of one delivery's behaviour lines into the table at ``location``.

    A delivery that the table has already is left alone, and false returned.
    Lines that cannot be parsed are stored with the run under ``rejected``.
    """
    number, version = latest_version(location)
    deliveries = version.get("deliveries", [])
    if delivery in deliveries:
        return False
    run = f"runs/{number + 1:012d}-{uuid.uuid4().hex[:12]}"
    parsed = ingest.parse_user_behavior(lines)
    ingest.rejected(parsed, "behavior_log", ingest.file_locator()).write.parquet(f"{location}/{run}/rejected")

    visits = with_window_end(visitors.filter_behavior(ingest.accepted(parsed, ["user_id", "behavior", "ts"])), "ts", visitors.HOUR)
    place = visitor_slot("user_id") + 1
    (visits.groupBy("window_end", F.bitmap_bucket_number(place).alias("bucket"))
     .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).write.parquet(f"{location}/{run}/new"))
    new = spark.read.schema(SLOTS_SCHEMA).parquet(f"{location}/{run}/new")

    hours, stored = new.select("window_end").distinct(), _counts(spark, location, version)
    earlier = [row[0] for row in stored.join(hours, "window_end", "left_semi").select("slots_in").distinct().collect()]
    if earlier:  # the runs that last wrote one of these hours
        paths = [f"{location}/{folder}/slots" for folder in earlier]
        old = spark.read.schema(SLOTS_SCHEMA).parquet(*paths).withColumn("slots_in", F.regexp_extract(
            F.col("_metadata.file_path"), "(runs/[^/]+)/slots/", 1))
        current = stored.select("window_end", "slots_in")
        new = new.unionByName(old.join(hours, "window_end", "left_semi").join(current, ["window_end", "slots_in"], "left_semi")
                              .drop("slots_in"))
    new.groupBy("window_end", "bucket").agg(F.bitmap_or_agg("bits").alias("bits")).write.parquet(f"{location}/{run}/slots")

    counts = (spark.read.schema(SLOTS_SCHEMA).parquet(f"{location}/{run}/slots").groupBy("window_end")
              .agg(F.sum(F.bitmap_count("bits")).alias("uv")).withColumn("slots_in", F.lit(run)))
    counts.unionByName(stored.join(hours, "window_end", "left_anti")).coalesce(1).write.parquet(f"{location}/{run}/counts")
    publish_version(location, number + 1, {"deliveries": [*deliveries, delivery], "counts": f"{run}/counts"})
    return True


def add_new_deliveries(spark: SparkSession, lines: DataFrame, location: str) -> int:
    """Run once for each folder of ``lines`` that the table has not read yet, in their order; returns how many."""
    names = sorted(row[0] for row in lines.select(folder_of("file_name")).distinct().collect())  # one for each delivery
    runs = 0
    for name in names:
        # The prefix lets the scan skip other folders' lines.
        own = lines.where(F.col("file_name").startswith(f"{name}/" if name else "") & (folder_of("file_name") == name))
        runs += add_lines(spark, own, name, location)
    return runs


def publish_visitor_counts(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Bring the table at ``location`` (by default a new one) up to date with the behaviour log, and read it."""
    location = location or new_work_dir(spark, "visitor_counts")
    add_new_deliveries(spark, read_table(spark, tables_dir, "behavior_log"), location)
    return read_visitor_counts(spark, location)
