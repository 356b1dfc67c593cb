"""Word jobs over text messages: tokens, counts, running and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import words
from eventflow.sources.tables import read_table


def word_tokens(spark: SparkSession, tables_dir: str, separator: str = words.COMMA) -> DataFrame:
    return words.tokenize(read_table(spark, tables_dir, "word_lines"), separator)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma-separated token of every message."""
    return word_tokens(spark, tables_dir).select("kafka_partition", "kafka_offset", "pos", "token")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every exact token over all messages."""
    return words.word_count(word_tokens(spark, tables_dir))


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its word's count so far."""
    return words.running_word_count(word_tokens(spark, tables_dir))


def word_count_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-token counts in 10 s windows sliding by 5 s of arrival time."""
    return words.windowed_word_count(word_tokens(spark, tables_dir), 10, 5)


def tab_word_count_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tab-token counts in 2 s windows sliding by 1 s of arrival time."""
    return words.windowed_word_count(word_tokens(spark, tables_dir, words.TAB), 2, 1)


def project_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token mapped to 'kafka_' plus the token."""
    return words.prefix_tokens(word_tokens(spark, tables_dir))
