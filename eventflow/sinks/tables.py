"""Writing job results where other readers can load them.

* :func:`replace_table` publishes a whole result; a rerun replaces it.
* :func:`upsert_rows` merges keyed rows into a partitioned table: rows
  with a key already stored replace it, other rows stay, and only the
  partitions that received updates are rewritten (dynamic partition
  overwrite), so a reader never sees two rows for one key and a rerun with
  the same input leaves the same table.
* :func:`append_batch` / :func:`read_latest` store each micro-batch's
  changed rows under its batch id; rewriting a batch replaces it, and
  readers take the row of the highest batch per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import new_work_dir
from eventflow.sinks.files import remove_own_folder


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and return a reader of it.

    For intermediate results read by several branches of a plan: the
    branches scan the written columns instead of each recomputing (and
    re-parsing) the input, and the lineage is cut at this point.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``, replacing any earlier content."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_rows(spark: SparkSession, updates: DataFrame, path: str, keys: Sequence[str],
                partition_col: str) -> None:
    """Merge ``updates`` (at most one row per key) into the table at ``path``.

    ``partition_col`` must be a function of the keys. Stored rows of the
    touched partitions whose key is not updated are carried over; the
    merged partitions go through a staging folder (a job may not overwrite
    what it reads) and then replace their partitions in the table.
    """
    stored = _stored(spark, path)
    own = new_work_dir(spark, "upsert-updates")
    updates.write.parquet(own)
    merged = updates = spark.read.parquet(own)
    if stored is not None:
        touched = updates.select(partition_col).distinct()
        kept = (stored.join(touched, partition_col, "left_semi")
                .join(updates.select(*keys), list(keys), "left_anti"))
        merged = kept.unionByName(updates.select(*stored.columns))
    staging = new_work_dir(spark, "upsert-staging")
    merged.write.mode("overwrite").parquet(staging)
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    remove_own_folder(staging)
    remove_own_folder(own)


def append_batch(df: DataFrame, path: str, batch_id: int, options: dict[str, str] | None = None) -> None:
    """Store one micro-batch's changed rows; writing the same batch again replaces it.

    The batch's folder is written directly: ``partitionBy`` would sort all rows by their one batch id first.
    """
    df.write.mode("overwrite").options(**(options or {})).parquet(f"{path}/batch_id={batch_id}")


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The newest stored row per key across all batches written by :func:`append_batch`."""
    reader = spark.read
    if schema:
        reader = reader.schema(f"{schema}, batch_id bigint")
    stored = reader.parquet(path)
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id"))
    return stored.groupBy(*keys).agg(latest.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c)
                                                                           for c in values])
