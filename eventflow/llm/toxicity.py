"""Scoring texts for toxicity with two Kneser-Ney language models.

One model learns from texts labelled toxic, the other from ordinary ones. Both
predict a word from the one before it, discount what they have seen, and fall
back on their own word counts and from there on counts that they share: in how
many classes a word occurs at all. A rare expression therefore weighs little
unless one class really prefers it.

A text is compared by its log-likelihood under both models per word of the
text, and by the same ratio for its most telling word alone, so that one
expression in a long text still shows. A logistic function of the two, fitted
on labelled texts that the counts did not come from, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import documents
from eventflow.llm.text_arrays import (LETTER_OR_DIGIT, lower_ascii, pieces, prefix_hashes, shingle_hashes,
                                       span_hashes, utf8, word_spans)

#: Labelled texts of each class that the counts come from, and texts that set the score's weights, at most. They are
#: chosen by a hash of their id.
SAMPLE_TEXTS = 12_000
#: Words and word pairs that the models keep, the most frequent ones. Those that neither class has seen more often than
#: the discount say nothing and are left out before.
MODEL_ENTRIES = 300_000
#: What every count is lowered by before it speaks for its class; the shared counts take over the difference.
DISCOUNT = 2.0
THRESHOLD = 0.3


@dataclass
class ToxicityModel:
    """Sorted hashes of words and pairs with the log-likelihood ratios (toxic to ordinary) they stand for."""

    words: np.ndarray
    word_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """For each text: 1, the log-likelihood ratio per word, and the highest ratio of a single word."""
        data, offsets = utf8(texts)
        data = lower_ascii(data)
        starts, ends, before = word_spans(data, offsets, LETTER_OR_DIGIT)
        words = span_hashes(prefix_hashes(data), starts, ends)
        alone = _look_up(self.words, self.word_ratio, words, np.zeros(len(words)))
        ratio = alone.copy()
        if len(words) > 1:
            first = np.zeros(len(words) + 1, bool)
            first[before[:-1]] = True
            after = np.flatnonzero(~first[1:-1]) + 1  # words with another one before them in the text
            ratio[after] = _look_up(self.pairs, self.pair_ratio, shingle_hashes(words, 2)[after - 1], ratio[after])
        sums = np.append(0.0, np.cumsum(ratio))
        counts = np.diff(before)
        out = np.zeros((len(counts), 3))
        out[:, 0] = 1
        some = np.flatnonzero(counts)
        if len(some):
            out[some, 1] = (sums[before[some + 1]] - sums[before[some]]) / counts[some]
            out[some, 2] = np.maximum.reduceat(alone, before[some])
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    if not len(keys):
        return otherwise
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def _counts(texts: DataFrame) -> DataFrame:
    """In how many texts of each class two words follow each other (``pair``, ``a``, ``b``).

    A text's first word follows 0. Texts are counted, not occurrences: a word
    that one text repeats is no more telling for that.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            data = lower_ascii(data)
            starts, ends, before = word_spans(data, offsets, LETTER_OR_DIGIT)
            words = span_hashes(prefix_hashes(data), starts, ends)
            previous = np.append(np.zeros(1, np.uint64), words[:-1])[:len(words)]
            pair = np.append(np.zeros(1, np.uint64), shingle_hashes(words, 2))[:len(words)]
            first = before[:-1][np.diff(before) > 0]
            previous[first] = 0
            pair[first] = words[first]
            text = np.repeat(np.arange(piece.num_rows), np.diff(before))
            order = np.lexsort((pair, text))
            once = np.ones(len(order), bool)
            once[1:] = (pair[order[1:]] != pair[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
            pair, previous, words, text = (x[order[once]] for x in (pair, previous, words, text))
            toxic = piece.column("toxic").to_numpy()[text]
            for label in (0, 1):
                own = np.flatnonzero(toxic == label)
                values, at, n = np.unique(pair[own], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "pair": values.view(np.int64), "a": previous[own[at]].view(np.int64),
                    "b": words[own[at]].view(np.int64), "toxic": np.full(len(at), label * n),
                    "ordinary": np.full(len(at), (1 - label) * n)})

    return (texts.mapInArrow(count, "pair bigint, a bigint, b bigint, toxic bigint, ordinary bigint")
            .groupBy("pair", "a", "b").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _ratios(counts: DataFrame) -> tuple[np.ndarray, ...]:
    """Kneser-Ney log-likelihood ratios of words and of pairs."""
    both = F.col("toxic") + F.col("ordinary")
    counts = documents.stored(counts, "word-pairs")
    classes = (F.col("toxic") > 0).cast("int") + (F.col("ordinary") > 0).cast("int")
    words = (counts.groupBy("b").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
             .withColumn("classes", classes))
    totals = words.agg(F.sum("toxic"), F.sum("ordinary"), F.sum("classes"),
                       *[F.sum(F.least(F.col(c), F.lit(DISCOUNT))) for c in ("toxic", "ordinary")]).first()
    if not totals[0] or not totals[1]:
        return tuple(np.zeros(0, np.uint64 if k % 2 == 0 else float) for k in range(4))
    telling = F.greatest("toxic", "ordinary") > DISCOUNT
    words = words.where(telling).orderBy(both.desc(), "b").limit(MODEL_ENTRIES).toPandas().sort_values("b", key=_unsigned)
    shared = words["classes"].to_numpy() / totals[2]
    chance = {c: np.maximum(words[c].to_numpy() - DISCOUNT, 0) / totals[k] + totals[3 + k] / totals[k] * shared
              for k, c in enumerate(("toxic", "ordinary"))}
    word_keys = _unsigned(words["b"]).to_numpy()
    word_ratio = np.log(chance["toxic"] / chance["ordinary"])

    pairs = (counts.where(telling).orderBy(both.desc(), "pair").limit(MODEL_ENTRIES).toPandas()
             .sort_values("pair", key=_unsigned))
    previous = pairs.groupby("a")
    at = np.minimum(np.searchsorted(word_keys, _unsigned(pairs["b"]).to_numpy()), len(word_keys) - 1)
    known = word_keys[at] == _unsigned(pairs["b"]).to_numpy()
    logs = {}
    for c in ("toxic", "ordinary"):
        total = previous[c].transform("sum").to_numpy()
        lowered = pairs[c].clip(upper=DISCOUNT).groupby(pairs["a"]).transform("sum").to_numpy()
        seen = np.maximum(pairs[c].to_numpy() - DISCOUNT, 0)
        some = np.maximum(total, 1)
        fall_back = np.where(total > 0, lowered / some, 1.0)
        logs[c] = np.log(seen / some + fall_back * chance[c][at])
    return (word_keys, word_ratio, _unsigned(pairs["pair"]).to_numpy()[known],
            (logs["toxic"] - logs["ordinary"])[known])


def _unsigned(column):
    return column.astype("int64").astype("uint64")


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method with a slight pull towards 0."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - 0.01 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.01 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from the labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1; others are left out).

    A fifth of the labelled texts is set apart and, with its own share of toxic
    ones, sets the score's weights. Of the rest, each class gives up to
    ``SAMPLE_TEXTS`` to the counts, however few the other has: ratios are taken
    of each class's own total. Without texts of both classes no word tells them
    apart, and all texts score alike.
    """
    order = F.xxhash64("doc_id")
    apart = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(5)) == 0
    labels = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("bigint").alias("toxic"),
                           apart.alias("apart")).where("toxic in (0, 1)")
    chosen = labels.where("apart").orderBy(order, "doc_id").limit(SAMPLE_TEXTS)
    for label in (0, 1):
        own = labels.where(f"not apart and toxic = {label}").orderBy(order, "doc_id").limit(SAMPLE_TEXTS)
        chosen = chosen.unionByName(own)
    sample = documents.stored(documents.keyed(docs).join(F.broadcast(chosen), "doc_id").dropDuplicates(["text_key"]),
                              "labelled-texts")  # the broadcast side has at most 3 * SAMPLE_TEXTS rows
    model = ToxicityModel(*_ratios(_counts(sample.where("not apart").select("text", "toxic"))), np.zeros(3))
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for piece in pieces(batches):
            _, mean, highest = own.features(piece.column("text")).T
            yield pa.RecordBatch.from_pydict({"mean": mean, "highest": highest, "toxic": piece.column("toxic")})

    rows = sample.where("apart").select("text", "toxic").mapInArrow(measure, "mean double, highest double, toxic bigint")
    rows = rows.toPandas()
    features = np.column_stack([np.ones(len(rows)), rows[["mean", "highest"]].to_numpy(float).reshape(-1, 2)])
    model.weights = _fit(features, rows["toxic"].to_numpy(float))
    return model


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, text_key, score`` of every document; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(*shared.value)
        for piece in pieces(batches):
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("text_key"),
                                              pa.array(own.score(piece.column("text")))],
                                             ["doc_id", "text_key", "score"])

    return documents.keyed(docs).mapInArrow(rate, "doc_id bigint, text_key bigint, score double")


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents by a model that never saw the labels of a quarter of them, the held-out ones."""
    docs = documents.read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, documents.read(spark, tables_dir, "labels").where(~held_out))
    return score(docs, model).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                                     (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with all their columns, whatever their names."""
    toxic = score(docs, train(docs, labels)).where(F.col("score") >= THRESHOLD).select("doc_id", "text_key").distinct()
    return documents.join_rows(documents.whole(docs), toxic, "left_anti").select("row.*")
