"""Running (cumulative) aggregates per key in an explicit order.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key
in one task, which fails when one key holds a large share of the data.
These functions split each key's ordered rows into chunks (contiguous
ranges of the order, such as a second of event time or a block of
sequence numbers):

1. chunk totals are aggregated with map-side combining;
2. a small window over the chunk totals of each key gives each chunk's
   offset (the total of all earlier chunks);
3. rows are joined to their chunk offset and a window inside the chunk adds
   the running part. The join and that window share one hash partitioning.

No task holds more than one chunk of a key, and the offsets table has one
row per key and chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import MICROS, micros

DEFAULT_SEQ_CHUNK = 1 << 16
RUN_LENGTH = 3
CONCAT_PREFIX = "Contains_"
_BEFORE_ALL = -(1 << 63)  # the chunk of what came before these rows


def seq_chunk(seq_col: str, rows: int = DEFAULT_SEQ_CHUNK) -> Column:
    """Chunk by blocks of a unique sequence number: at most ``rows`` rows each."""
    seq = F.col(seq_col)
    return ((seq - F.pmod(seq, F.lit(rows))) / F.lit(rows)).cast("bigint")


def time_chunk(ts_col: str, seconds: int = 1) -> Column:
    """Chunk by aligned intervals of event time."""
    m = micros(ts_col)
    width = seconds * MICROS
    return ((m - F.pmod(m, F.lit(width))) / F.lit(width)).cast("bigint")


def _chunk_offsets(chunk_totals: DataFrame, keys: Sequence[str], total_col: str) -> DataFrame:
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunk_totals.select(*keys, "_chunk",
                               F.coalesce(F.sum(total_col).over(earlier), F.lit(0)).alias("_offset"))


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column,
                  value: Column | None = None, out: str = "running", start: DataFrame | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` (or the row count) over the key's rows
    up to and including this one in ``order``. Nulls add nothing.

    ``chunk`` must not decrease along ``order`` within a key, and ``order``
    must be a total order within a key. Key columns must not be null.
    ``start`` has the sums (``carried``) that keys have before these rows.
    """
    v = F.lit(1).cast("bigint") if value is None else value
    d = df.withColumn("_chunk", chunk).withColumn("_v", v)
    totals = d.groupBy(*keys, "_chunk").agg(F.sum("_v").alias("_t"))
    if start is not None:
        totals = totals.unionByName(start.select(*keys, F.lit(_BEFORE_ALL).alias("_chunk"), F.col("carried").alias("_t")))
    offsets = _chunk_offsets(totals, keys, "_t")
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    return (d.join(offsets, on=[*keys, "_chunk"], how="inner")
            .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_v").over(inside), F.lit(0)))
            .drop("_chunk", "_v", "_offset"))


def totals_after(df: DataFrame, keys: Sequence[str], value: Column | None = None,
                 start: DataFrame | None = None) -> DataFrame:
    """``carried``: each key's sum after these rows, to start later ones from."""
    v = F.lit(1).cast("bigint") if value is None else value
    totals = df.groupBy(*keys).agg(F.coalesce(F.sum(v), F.lit(0)).alias("carried"))
    if start is None:
        return totals
    return totals.unionByName(start.select(*keys, "carried")).groupBy(*keys).agg(F.sum("carried").alias("carried"))


def running_sum(df: DataFrame, key: str, order_col: str, value_col: str, out: str = "running_sum",
                chunk_rows: int = DEFAULT_SEQ_CHUNK, start: DataFrame | None = None) -> DataFrame:
    """Cumulative sum of ``value_col`` per key in ``order_col`` order (a unique sequence)."""
    return running_total(df, [key], [order_col], seq_chunk(order_col, chunk_rows),
                         F.col(value_col), out, start).withColumn(out, F.col(out).cast("bigint"))


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], chunk: Column,
                out: str = "row_no", start: DataFrame | None = None) -> DataFrame:
    """1-based position of each row within its key under ``order``."""
    return running_total(df, keys, order, chunk, None, out, start).withColumn(out, F.col(out).cast("bigint"))


def _joined(order_col: str, value_col: str, separator: str) -> Column:
    """The non-null values of a group, in order, as one text."""
    pieces = F.filter(F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(value_col).alias("v")))),
                      lambda s: s["v"].isNotNull())
    return F.array_join(F.transform(pieces, lambda s: s["v"].cast("string")), separator)


def texts_after(df: DataFrame, key: str, order_col: str, value_col: str, separator: str = " _ ",
                start: DataFrame | None = None) -> DataFrame:
    """``carried``: each key's values as text after these rows, to start later ones from."""
    texts = df.groupBy(key).agg(_joined(order_col, value_col, separator).alias("carried"))
    if start is None:
        return texts
    before = start.select(key, F.col("carried").alias("_before"))
    both = F.filter(F.array("_before", "carried"), lambda t: t != "")
    return texts.join(before, key, "full").select(key, F.array_join(both, separator).alias("carried"))


def running_concat(df: DataFrame, key: str, order_col: str, value_col: str, prefix: str = CONCAT_PREFIX,
                   separator: str = " _ ", out: str = "contents",
                   chunk_rows: int = DEFAULT_SEQ_CHUNK, start: DataFrame | None = None) -> DataFrame:
    """``prefix`` plus the key's non-null values so far, in order, joined by ``separator``.

    ``start`` has the texts (``carried``) that keys have before these rows.

    Each chunk's text, with all earlier ones before it, is built once, and a
    row's text is cut from it as the row is put out. So a hot key's rows are
    spread over many tasks, and only values and lengths are sorted; the output
    itself grows with the square of the rows per key.
    """
    chunk = seq_chunk(order_col, chunk_rows)
    chunk_text = df.groupBy(key, chunk.alias("_chunk")).agg(_joined(order_col, value_col, separator).alias("_text"))
    lengths = None
    if start is not None:
        chunk_text = chunk_text.unionByName(start.select(key, F.lit(_BEFORE_ALL).alias("_chunk"), F.col("carried").alias("_text")))
        lengths = start.where("carried != ''").select(key, (F.octet_length("carried") + len(separator.encode()))
                                                      .cast("bigint").alias("carried"))
    so_far = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    texts = chunk_text.select(
        key, "_chunk", F.concat(F.lit(prefix), F.array_join(F.filter(F.collect_list("_text").over(so_far), lambda t: t != ""),
                                                            separator)).cast("binary").alias("_text"))
    # Bytes of the values and the separator after each: where a row's text ends.
    ends = running_total(df, [key], [order_col, value_col], chunk,
                         (F.octet_length(F.col(value_col).cast("string")) + len(separator.encode())).cast("bigint"), "_end", lengths)
    end = len(prefix.encode()) + F.greatest(F.col("_end") - len(separator.encode()), F.lit(0))
    # The rows are small until their texts are cut, so Spark would merge them into few tasks if it chose the number.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (ends.withColumn("_chunk", chunk).repartition(tasks, key, "_chunk").join(texts, on=[key, "_chunk"], how="inner")
            .withColumn(out, F.substring("_text", F.lit(1), end.cast("int")).cast("string"))
            .drop("_chunk", "_text", "_end"))


def run_parts(df: DataFrame, key: str, order_col: str, value_col: str, run_length: int = RUN_LENGTH,
              chunk_rows: int = DEFAULT_SEQ_CHUNK, start: DataFrame | None = None) -> DataFrame:
    """Runs of ``run_length`` non-null values per key as far as these rows have them.

    ``key, run_no, run_rows, run_sum, last_seq``. ``start`` has the number of values
    (``carried``) that keys have before these rows; their open runs go on.
    """
    numbered = row_numbers(df.where(F.col(value_col).isNotNull()), [key], [order_col],
                           seq_chunk(order_col, chunk_rows), "_pos", start)
    runs = numbered.withColumn("run_no", F.floor((F.col("_pos") - 1) / run_length).cast("bigint") + 1)
    return runs.groupBy(key, "run_no").agg(F.count(F.lit(1)).alias("run_rows"), F.sum(value_col).alias("run_sum"),
                                           F.max(order_col).alias("last_seq"))


def count_window_average(df: DataFrame, key: str, order_col: str, value_col: str, run_length: int = RUN_LENGTH,
                         chunk_rows: int = DEFAULT_SEQ_CHUNK) -> DataFrame:
    """Mean of each complete run of ``run_length`` non-null values per key.

    Returns ``key, run_no, last_seq, avg``; a trailing partial run gives nothing.
    """
    runs = run_parts(df, key, order_col, value_col, run_length, chunk_rows)
    return (runs.where(F.col("run_rows") == run_length)
            .select(key, "run_no", "last_seq", (F.col("run_sum") / run_length).alias("avg")))
