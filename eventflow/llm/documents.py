"""Reading and keying corpus tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sinks.files import remove_own_folder
from eventflow.sinks.tables import materialize

#: The columns of the ``documents`` table.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; any store that Spark can read will do."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def text_key(text: str = "text") -> Column:
    """A hash of the text that, with the id, tells rows apart when ids repeat."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keyed(docs: DataFrame, *others: str) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text`` (null: empty), all that most row-wise operators ship to Python."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_key().alias("text_key"),
                       F.coalesce("text", F.lit("")).alias("text"), *others)


def whole(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``row``, all columns in one, so that none can clash with those of a later join."""
    return docs.select("doc_id", text_key().alias("text_key"), F.struct("*").alias("row"))


def join_rows(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join what was found out about rows (``right``) to the rows, by ``doc_id`` and ``text_key``; null ids match."""
    right = right.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    same = left["doc_id"].eqNullSafe(right["_doc_id"]) & (left["text_key"] == right["_text_key"])
    return left.join(right, same, how).drop("_doc_id", "_text_key")


@contextmanager
def _dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Free the disk that a job's shuffles take as soon as the job has ended."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written once to the shared folder and read from there.

    Later steps start from the files: nothing is computed twice, and a lost
    executor costs no more than the step that it was working on.
    """
    with _dropping_shuffles(rows.sparkSession):
        return materialize(rows, name)


def discard(rows: DataFrame) -> None:
    """Delete the files behind rows that :func:`stored` returned, once nothing reads them any more."""
    files = rows.inputFiles()
    if files:
        remove_own_folder(files[0].rpartition("/")[0])
