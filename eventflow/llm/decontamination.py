"""Finding benchmark passages in documents by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a document word
is hit if it lies inside an occurrence of any window. A window is contained in
a document only if all of the window's shingles are; so it is enough to join
on one of them, and the rarest in the corpus is the one that meets the fewest
documents. The shingle's place gives the only possible place of the window,
which must lie inside the document; its words are then compared one by one.

Documents are read twice: once to count the benchmark's shingles, once to find
the join shingles. Only occurrences of these leave the reading tasks, sifted by
a table of flags whose size does not depend on either input.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventflow.llm import documents
from eventflow.llm.flags import flag_table, flagged
from eventflow.llm.text_arrays import (LETTER_OR_DIGIT, lower_ascii, pieces, prefix_hashes, shingle_hashes,
                                       span_hashes, utf8, word_spans)

WINDOW_WORDS = 10
#: Windows are joined on shingles of this many words, or on all words of a shorter item.
SHINGLE_WORDS = 3

_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def _words(text: str) -> list[str]:
    return _WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))


def benchmark_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: ``words``, ``items`` that hold them, and ``shingles`` (hash, size, place)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = _words(text)
                if not words:
                    continue
                data, offsets = utf8(pa.array(words))
                hashes = span_hashes(prefix_hashes(data), offsets[:-1], offsets[1:])
                size = min(SHINGLE_WORDS, len(words))
                joined = shingle_hashes(hashes, size).view(np.int64).tolist()
                length = min(window, len(words))
                rows += [{"item_id": item_id, "words": words[i:i + length],
                          "shingles": [{"hash": joined[i + k], "size": size, "place": k}
                                       for k in range(length - size + 1)]}
                         for i in range(len(words) - length + 1)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({
                "item_id": pa.string(), "words": pa.list_(pa.string()),
                "shingles": pa.list_(pa.struct({"hash": pa.int64(), "size": pa.int32(), "place": pa.int32()}))}))

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    cut_up = texts.mapInArrow(cut, "item_id string, words array<string>, "
                                   "shingles array<struct<hash: bigint, size: int, place: int>>")
    return cut_up.groupBy("words").agg(F.collect_set("item_id").alias("items"), F.first("shingles").alias("shingles"))


def _flags(spark: SparkSession, shingles: DataFrame):
    """For each shingle size in use, a broadcast table of flags by shingle hash."""
    sizes = [row["size"] for row in shingles.select("size").distinct().collect()]  # at most SHINGLE_WORDS
    return spark.sparkContext.broadcast({n: flag_table(shingles.where(F.col("size") == n), "hash") for n in sizes})


def _flagged(batch: pa.RecordBatch, tables: dict[int, np.ndarray]):
    """The words of a piece and, for each shingle size, the flagged shingles' first words and hashes."""
    data, offsets = utf8(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, before = word_spans(data, offsets, LETTER_OR_DIGIT)
    words = span_hashes(prefix_hashes(data), starts, ends)
    found = []
    for size, table in tables.items():
        joined = shingle_hashes(words, size)
        at = np.flatnonzero(flagged(table, joined))
        text = np.searchsorted(before, at, "right") - 1
        inside = at + size <= before[text + 1]
        found.append((size, at[inside], text[inside], joined[at[inside]].view(np.int64)))
    return data, starts, ends, before, found


def _shingle_counts(texts: DataFrame, flags) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            for _, _, _, hashes in _flagged(piece, flags.value)[-1]:
                values, counts = np.unique(hashes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"hash": values, "n": counts})

    return texts.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _occurrences(texts: DataFrame, flags, window: int) -> DataFrame:
    """Each text with its number of words and the flagged shingles in it.

    An occurrence has the shingle's hash, the number of its first word, and the
    words around it (``words``, from word ``first`` on) that a window may cover.
    """
    occurrence = pa.struct({"hash": pa.int64(), "at": pa.int64(), "first": pa.int64(), "words": pa.list_(pa.string())})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, starts, ends, before, found = _flagged(piece, flags.value)
            out: list[list[dict]] = [[] for _ in range(piece.num_rows)]
            for _, at, text, hashes in found:
                low = np.maximum(at - window + 1, before[text])
                high = np.minimum(at + window, before[text + 1])
                for i, row, hash_, a, b in zip(at.tolist(), text.tolist(), hashes.tolist(), low.tolist(),
                                               high.tolist(), strict=True):
                    words = [data[s:e].tobytes().decode() for s, e in zip(starts[a:b], ends[a:b], strict=True)]
                    first = int(before[row])
                    out[row].append({"hash": hash_, "at": i - first, "first": a - first, "words": words})
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), pa.array(np.diff(before)),
                 pa.array(out, pa.list_(occurrence))], ["doc_id", "text_key", "n_words", "found"])

    return texts.mapInArrow(find, "doc_id bigint, text_key bigint, n_words bigint, found array<struct<"
                                  "hash: bigint, at: bigint, first: bigint, words: array<string>>>")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: words, hit words and the items whose windows occur in it.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; further columns are left out. A null or wordless text has no
    words and no hits; a wordless item has no window. Repeated documents give
    repeated rows, repeated items count by distinct ``item_id``. Returns
    ``doc_id, text_key, n_words, n_hit, items`` (sorted as strings).
    """
    spark = docs.sparkSession
    texts = documents.keyed(docs)
    windows = documents.stored(benchmark_windows(items, window), "benchmark-windows")
    shingles = windows.select("words", "items", F.inline("shingles"))
    counts = _shingle_counts(texts, _flags(spark, shingles))
    rarest = F.min_by(F.struct("hash", "size", "place"), F.struct(F.coalesce("n", F.lit(0)), "hash", "place"))
    keys = documents.stored(shingles.join(counts, "hash", "left").groupBy("words")
                       .agg(F.first("items").alias("items"), rarest.alias("key"))
                       .select(F.col("words").alias("window"), "items", "key.*"), "benchmark-keys")

    read = documents.stored(_occurrences(texts, _flags(spark, keys), window), "benchmark-occurrences")
    start = F.col("at") - F.col("place")
    size = F.size("window")
    at = (start - F.col("first") + 1).cast("int")
    hits = (read.select("doc_id", "text_key", F.inline("found")).join(keys, "hash")
            .where((start >= F.col("first")) & (at + size - 1 <= F.size("words")))
            .where(F.slice("words", at, size) == F.col("window"))
            .select("doc_id", "text_key", "items", start.alias("start"), (start + size).alias("end")).distinct())
    earlier = (Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    spans = hits.withColumn("fresh", fresh).groupBy("doc_id", "text_key").agg(F.sum("fresh").alias("n_hit"))
    named = (hits.select("doc_id", "text_key", F.explode("items").alias("item")).distinct()
             .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list("item")).alias("items")))
    found = documents.join_rows(spans, named, "inner")
    return documents.join_rows(read.drop("found"), found).select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 10-word windows of the benchmark, and of which items."""
    found = find_benchmark_passages(documents.read(spark, tables_dir, "documents"),
                                    documents.read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns, whatever their names."""
    found = find_benchmark_passages(docs, items).where("n_hit > 0").select("doc_id", "text_key").distinct()
    return documents.join_rows(documents.whole(docs), found, "left_anti").select("row.*")
