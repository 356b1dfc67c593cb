"""Tokens of text messages and word counts: totals, running and windowed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions import split_fields
from eventflow.operators.running import row_numbers, time_chunk
from eventflow.operators.windows import sliding_count

COMMA = ","
TAB = "\t"
WORD_PREFIX = "kafka_"


def tokenize(messages: DataFrame, separator: str = COMMA, skip_empty: bool = False,
             value_col: str = "value") -> DataFrame:
    """One row per token: ``kafka_partition, kafka_offset, kafka_ts, pos, token``.

    Leading and inner empty tokens are kept, trailing ones dropped; a value of
    only separators gives no token and an empty value one empty token (none
    with ``skip_empty``). Tokens are not trimmed, case-folded or normalized.
    """
    src = messages.where(F.col(value_col) != "") if skip_empty else messages
    return src.select("kafka_partition", "kafka_offset", "kafka_ts",
                      F.posexplode(split_fields(F.col(value_col), separator)).alias("pos", "token"))


def word_count(tokens: DataFrame) -> DataFrame:
    """Occurrences per exact token: ``word, count``."""
    return tokens.groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, chunk_seconds: int = 1, start: DataFrame | None = None) -> DataFrame:
    """Every occurrence with its word's count so far.

    Order: ``kafka_ts, kafka_partition, kafka_offset, pos``. Returns
    ``kafka_partition, kafka_offset, pos, word, count``. ``start`` has the
    counts (``carried``) that words have before these tokens.
    """
    words = tokens.withColumnRenamed("token", "word")
    counted = row_numbers(words, ["word"], ["kafka_ts", "kafka_partition", "kafka_offset", "pos"],
                          time_chunk("kafka_ts", chunk_seconds), "count", start)
    return counted.select("kafka_partition", "kafka_offset", "pos", "word", "count")


def windowed_word_count(tokens: DataFrame, size_seconds: int, slide_seconds: int,
                        ts_col: str = "kafka_ts") -> DataFrame:
    """Token counts per sliding window of arrival time: ``window_end, word, count``."""
    words = tokens.select(F.col(ts_col).alias("_at"), F.col("token").alias("word"))
    return sliding_count(words, "_at", size_seconds, slide_seconds, ["word"], "count")


def prefix_tokens(tokens: DataFrame, prefix: str = WORD_PREFIX) -> DataFrame:
    """Map each token to ``prefix + token``: ``kafka_partition, kafka_offset, pos, value``."""
    return tokens.select("kafka_partition", "kafka_offset", "pos",
                         F.concat(F.lit(prefix), F.col("token")).alias("value"))
