"""Score-message jobs: flattening, the area lookup and JSON enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import enrich
from eventflow.plans.ingestion import parsed_score_messages
from eventflow.sources.kafka import encode_records
from eventflow.sources.lookup import NoSnapshotError
from eventflow.sources.tables import read_table


def area_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "area_lookup")


def latest_area_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest snapshot of the area lookup; an error if the lookup was never filled."""
    lookup = area_lookup(spark, tables_dir)
    if lookup.isEmpty():
        raise NoSnapshotError("the area lookup has no snapshot")
    return enrich.latest_snapshot(lookup)


def flatten_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per element of each message's data array, with the message dt."""
    return enrich.flatten_json_records(parsed_score_messages(spark, tables_dir))


def dimension_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the latest snapshot of the area lookup."""
    return latest_area_lookup(spark, tables_dir).select("snapshot_at", "area", "countries")


def invert_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-to-area map of every snapshot, the greatest area winning conflicts."""
    return enrich.invert_dimension(area_lookup(spark, tables_dir))


def latest_country_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.invert_dimension(latest_area_lookup(spark, tables_dir))


def enrich_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted message with the area of its country in the latest snapshot."""
    return (enrich.enrich_area(parsed_score_messages(spark, tables_dir), latest_country_map(spark, tables_dir))
            .select("kafka_partition", "kafka_offset", "country_code", "area"))


def enrich_area_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted message with the snapshot current at its arrival and that snapshot's area."""
    messages = read_table(spark, tables_dir, "score_messages")
    last_arrival = messages.agg(F.max("kafka_ts")).scalar()
    return enrich.enrich_area_as_of(enrich.parse_messages(messages), area_lookup(spark, tables_dir), last_arrival)


def etl_enrich_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements of every accepted message stamped with dt and area, as JSON text."""
    return enrich.enriched_elements(parsed_score_messages(spark, tables_dir),
                                    latest_country_map(spark, tables_dir))


def area_scores_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many scores of each type every area received per day, and how high they were."""
    return enrich.scores_by_area(enrich.stamped_elements(parsed_score_messages(spark, tables_dir),
                                                         latest_country_map(spark, tables_dir)))


def kafka_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched elements as keyless topic records with UTF-8 values."""
    return encode_records(etl_enrich_json(spark, tables_dir))
