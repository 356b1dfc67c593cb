"""Drawing documents so that their words are spread like those of a target text.

Texts are seen as bags of hashed word n-grams. A bucket's gain is the logarithm
of how much more frequent it is in the target than in the documents; a
document's weight is the mean gain of its n-grams. The documents with the
highest sums of weight and Gumbel noise are drawn, which is the same as drawing
without replacement with chances in proportion to the exponential of the weight.

The only tables that tasks share have one entry for each bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm import documents
from eventflow.llm.text_arrays import pieces
from eventflow.operators.running import row_numbers, seq_chunk

BUCKETS = 10_000
#: The longest n-grams, in words.
WORDS = 2
#: Weights and noise are whole numbers of this fraction.
SCALE = 1000
SHARE_PERCENT = 25
LEAST_WORDS = 20
SEED = 7

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _bucketed(texts: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """The number of words of each text; and for each length of n-grams their texts and their buckets."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN_WORDS)
    flat, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
    full = pc.not_equal(flat, "")  # a text that starts or ends between words gives an empty one there
    row = row.filter(full).to_numpy()
    words = flat.filter(full).dictionary_encode()
    index = words.indices.to_numpy().astype(np.int64)
    spaced = [b" " + word.encode() for word in words.dictionary.to_pylist()]

    def lengths() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes, hashes = index, [crc32(word[1:]) for word in spaced]
        for size in range(1, longest + 1):
            if size > 1:  # lengthen each n-gram by the word that follows it
                codes = codes[:-1] * len(spaced) + index[size - 1:]
                grams = pa.array(codes).dictionary_encode()
                before, word = np.divmod(grams.dictionary.to_numpy(), max(1, len(spaced)))
                hashes = [crc32(spaced[w], hashes[b]) for b, w in zip(before.tolist(), word.tolist(), strict=True)]
                codes = grams.indices.to_numpy().astype(np.int64)
            inside = row[:len(codes)] == row[size - 1:]
            yield row[:len(codes)][inside], (np.array(hashes, np.int64) % buckets)[codes[inside]]

    return np.bincount(row, minlength=len(texts)), lengths()


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = WORDS) -> np.ndarray:
    """How many n-grams of the column ``text`` fall into each bucket; every task adds up its own texts first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in pieces(batches):
            for _, found in _bucketed(piece.column("text"), buckets, longest)[1]:
                total += np.bincount(found, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    sums = (texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())  # at most one row for each bucket
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Scaled logarithm of each bucket's share in the target to its share in the source, one added to all counts."""
    s, t = source.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int = WORDS) -> DataFrame:
    """``doc_id, text_key, n_words, n_features, weight`` of each row; a text without words has weight 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)  # one number for each bucket

    def weigh_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            n_words, lengths = _bucketed(piece.column("text"), len(shared.value), longest)
            features, total = (np.zeros(piece.num_rows, np.int64) for _ in range(2))
            for row, found in lengths:
                ends = np.searchsorted(row, np.arange(piece.num_rows + 1))
                features += np.diff(ends)
                total += np.diff(np.append(0, np.cumsum(shared.value.take(found)))[ends])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), pa.array(n_words), pa.array(features),
                 pa.array(total // np.maximum(features, 1))], ["doc_id", "text_key", "n_words", "n_features", "weight"])

    return documents.keyed(docs).mapInArrow(
        weigh_texts, "doc_id bigint, text_key bigint, n_words bigint, n_features bigint, weight bigint")


def draw(weighed: DataFrame, share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS,
         seed: int = SEED) -> DataFrame:
    """Add ``score`` and ``rank``: 1, 2, 3, ... for the rows that are drawn, null for others.

    Of the rows with at least ``least_words`` words, ``share_percent`` in a
    hundred are drawn. Equal scores are ordered by ``doc_id`` (null last), then
    by ``text_key``. The noise depends on the seed and the id alone.
    """
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
                                      .cast("binary"), 256), 1, 8), 16, 10).cast("double")
    gumbel = F.floor(-SCALE * F.ln(-F.ln((noise + 0.5) / 2.0**32)))
    scored = documents.stored(weighed.withColumn("score", F.col("weight") + gumbel), "scores")
    enough = F.col("n_words") >= least_words
    wanted = share_percent * scored.where(enough).count() // 100

    # Scores are logarithms in thousandths, so there are at most some 10,000 different ones for any corpus.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = (scored.where(enough).groupBy("score").agg(F.count("*").alias("n"))
              .select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("_before")))
    last = levels.where(F.col("_before") < wanted).agg(F.min("score")).scalar()
    reached = F.coalesce(enough & (F.col("score") >= last), F.lit(False))
    order = F.coalesce("doc_id", F.lit(2**63 - 1))
    numbered = row_numbers(scored.where(reached).withColumn("_order", order), ["score"], ["_order", "text_key"],
                           seq_chunk("_order"), "_place").join(levels, "score")
    rank = F.col("_before") + F.col("_place")
    drawn = numbered.select(*scored.columns, F.when(rank <= wanted, rank).alias("rank"))
    return drawn.unionByName(scored.where(~reached).withColumn("rank", F.lit(None).cast("bigint")))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED, buckets: int = BUCKETS, longest: int = WORDS) -> DataFrame:
    """Weigh the rows of ``docs`` by their likeness to ``target`` and draw some: see :func:`weigh` and :func:`draw`.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; further
    columns are left out. Every row gives one row. Null texts have no words.
    An empty target makes all buckets equally rare there.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    return draw(weigh(docs, gain, longest), share_percent, least_words, seed)


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among those drawn."""
    drawn = resample(*(documents.read(spark, tables_dir, name) for name in ("documents", "benchmark")))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
