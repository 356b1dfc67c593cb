"""Row-wise maps, filters, renames and stream merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.operators.windows import with_window_end

TEMP_SUFFIX = "_temp"


def pair_with(df: DataFrame, key_col: str, value: int = 1, key_name: str = "key",
              value_name: str = "value") -> DataFrame:
    """One-to-one map of each row to a ``(key, value)`` pair, such as ``(word, 1)``."""
    return df.select(F.col(key_col).alias(key_name), F.lit(value).cast("bigint").alias(value_name))


def render_text(df: DataFrame, pattern: str, *cols: str, out: str = "text") -> DataFrame:
    """One-to-one map of each row to text with a printf-style pattern, e.g. ``"%s,%d"``."""
    return df.select(F.format_string(pattern, *[F.col(c) for c in cols]).alias(out))


def filter_even(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep rows whose value is not null and even."""
    return df.where(F.col(value_col).isNotNull() & (F.pmod(F.col(value_col), F.lit(2)) == 0))


def suffix_columns(df: DataFrame, suffix: str = TEMP_SUFFIX) -> DataFrame:
    """Rename every column to its name plus ``suffix``, keeping order and values."""
    return df.toDF(*[f"{name}{suffix}" for name in df.columns])


def union_all(first: DataFrame, second: DataFrame) -> DataFrame:
    """All rows of two same-typed inputs, duplicates kept."""
    return first.unionByName(second)


def connect_numbers_and_texts(numbers: DataFrame, texts: DataFrame) -> DataFrame:
    """Tag a number stream and a text stream into one: ``side, source_id, number, text``.

    Each side is mapped on its own; rows of the two are never matched.
    """
    left = numbers.select(F.lit("number").alias("side"), F.col("seq").cast("string").alias("source_id"),
                          F.col("value").cast("bigint").alias("number"),
                          F.lit(None).cast("string").alias("text"))
    right = texts.select(F.lit("text").alias("side"),
                         F.concat(F.col("kafka_partition").cast("string"), F.lit(":"),
                                  F.col("kafka_offset").cast("string")).alias("source_id"),
                         F.lit(None).cast("bigint").alias("number"), F.col("value").alias("text"))
    return left.unionByName(right)


def window_sum(df: DataFrame, ts_col: str, seconds: int, value_col: str = "value") -> DataFrame:
    """Sum and row count of all rows per tumbling window: ``window_end, total, rows``."""
    return (with_window_end(df, ts_col, seconds)
            .groupBy("window_end")
            .agg(F.sum(value_col).cast("bigint").alias("total"), F.count(F.lit(1)).alias("rows")))


__all__ = ["pair_with", "render_text", "filter_even", "suffix_columns", "union_all",
           "connect_numbers_and_texts", "window_sum"]
