"""Plain text files as one row per line, in batch or as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _folder_path(folder: str) -> str:
    """The folder as a path with a trailing '/', without any URI scheme."""
    path = folder.split("://", 1)[-1] if "://" in folder else folder
    path = path[len("file:"):] if path.startswith("file:") else path
    return path.rstrip("/") + "/"


def _lines(raw: DataFrame, folder: str) -> DataFrame:
    base = _folder_path(folder)
    # The file path is reported as a URI, in which a '+' stands for itself; keep what follows the folder.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    relative = F.substring(path, F.locate(base, path) + F.lit(len(base)), F.lit(1 << 30))
    # A '\r' right before the '\n' belongs to the line terminator.
    line = F.regexp_replace(F.col("value"), "\r\\z", "")
    return raw.select(relative.alias("file"), line.alias("line"))


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file, line`` for every line of every file under ``folder`` (batch).

    Lines are split on '\\n' only, so a '\\r' inside a line is kept.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return _lines(raw, folder)


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same rows as :func:`read_text_lines`, as new files arrive in ``folder``."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader.text(folder), folder)
