"""Scoring texts by language models learned from the corpus.

A text is its words, in lower case, and an end. The words of all training texts
are counted. A self-attention model over piece ids gives every word a chance
from its context, which is averaged with the word's share of the counts. The
plain counts alone, smoothed, give the score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import documents
from eventflow.llm.attention import WINDOW, AttentionModel
from eventflow.llm.piece_encoding import Encoder, PieceTable, model_path
from eventflow.llm.text_arrays import (NOT_SPACE, as_lists, lower_ascii, pieces, prefix_hashes, span_hashes, take_runs,
                                       utf8, word_spans)

#: Words whose counts every task knows; those of other words come by a join.
FREQUENT_WORDS = 200_000
#: Windows of ids that the attention model learns from at once.
TASK_WINDOWS = 40_000
#: Windows a step, and the rate of steps, when tasks go on from weights that are trained already.
BATCH = 96
LATER_RATE = 0.005
#: Weights in one row, when those of all tasks are averaged.
_ROW_WEIGHTS = 1 << 14
SMOOTHING = 0.1
#: What the attention model's chance of a word weighs against the word's share of the counts.
CONTEXT_WEIGHT = 0.6
#: Bytes of ids that a task works on at once.
ID_BYTES = 2 << 20
#: Words whose pieces a task remembers.
_REMEMBERED = 1 << 20
_END = 2  # the id of the control piece </s>, which stands before the first text too


def _words(batch: pa.RecordBatch):
    data, offsets = utf8(batch.column("text"))
    data = lower_ascii(data)
    starts, ends, before = word_spans(data, offsets, NOT_SPACE)
    return data, starts, ends, before, span_hashes(prefix_hashes(data), starts, ends)


class WordCutter:
    """Cuts words into pieces and remembers those that it has cut.

    The model's own library cuts them. The few that it would not give back as
    they were go through the :class:`Encoder`.
    """

    def __init__(self, table: PieceTable):
        from sentencepiece import SentencePieceProcessor

        self.table, self.encoder = table, None
        self.model = SentencePieceProcessor(model_proto=table.model) if table.model else None
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.first, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def cut(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row and the number of each word's ids; ``words`` has their hashes."""
        if len(self.hashes) > _REMEMBERED:
            self._forget()
        at, known = self._find(words)
        if not known.all():
            new = np.flatnonzero(~known)
            hashes, one = np.unique(words[new], return_index=True)
            self._learn(data, starts[new[one]], ends[new[one]], hashes)
            at, _ = self._find(words)
        counts = self.counts[at]
        return self.ids[take_runs(self.first[at], counts)], counts

    def _find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return at, self.hashes[at] == words

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        text = data.tobytes()
        ids, counts = np.zeros(0, np.int32), np.zeros(len(starts), np.int64)
        other = np.arange(len(starts))
        if self.model:
            lists = self.model.encode([text[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
            counts = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.fromiter(chain.from_iterable(lists), np.int32, counts.sum())
            back, offsets = spelled(self.table, ids, np.append(0, np.cumsum(counts)))
            begins = np.minimum(offsets[:-1] + 1, offsets[1:])  # behind the space
            other = np.flatnonzero(span_hashes(prefix_hashes(back), begins, offsets[1:]) != hashes)
        first = np.cumsum(counts) - counts + len(self.ids)
        parts = [self.ids, ids]
        if len(other):
            self.encoder = self.encoder or Encoder(self.table)
            lengths = ends[other] - starts[other] + 1  # every word with one space before it
            begins = np.cumsum(lengths) - lengths
            spaced = data[np.maximum(take_runs(starts[other] - 1, lengths), 0)]
            spaced[begins] = 0x20
            own, offsets = self.encoder.encode_words(spaced, begins, begins + lengths)
            first[other], counts[other] = offsets[:-1] + len(self.ids) + len(ids), np.diff(offsets)
            parts.append(own.astype(np.int32))
        order = np.argsort(merged := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes, self.ids = merged[order], np.concatenate(parts)
        self.first, self.counts = np.append(self.first, first)[order], np.append(self.counts, counts)[order]


def spelled(table: PieceTable, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that ids stand for, and where those of the ids at ``offsets`` begin."""
    lengths = np.diff(table.offsets)[ids]
    return table.data[take_runs(table.offsets[ids], lengths)], np.append(0, np.cumsum(lengths))[offsets]


def cut_texts(texts: DataFrame, table: PieceTable) -> DataFrame:
    """The rows with ``ids`` instead of ``text``: the piece ids of its words and an end, as bytes."""
    shared = texts.sparkSession.sparkContext.broadcast(astuple(table))
    others = [c for c in texts.columns if c != "text"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = WordCutter(PieceTable(*shared.value))
        for piece in pieces(batches):
            data, starts, ends, before, words = _words(piece)
            ids, counts = cutter.cut(data, starts, ends, words)
            ends_at = np.append(0, np.cumsum(counts))[before]
            ids = np.insert(ids, ends_at[1:], _END).astype(_kind(cutter.table))
            offsets = (ends_at + np.arange(len(before))) * ids.itemsize
            rows = pa.Array.from_buffers(pa.binary(), len(before) - 1, [None, pa.py_buffer(offsets.astype(np.int32)),
                                                                        pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in others], rows], [*others, "ids"])

    kept = ", ".join(f"{c} {texts.schema[c].dataType.simpleString()}" for c in others)
    return texts.select(*others, "text").mapInArrow(cut, f"{kept}, ids binary")


def _kind(table: PieceTable) -> np.dtype:
    return np.min_scalar_type(len(table.scores))


def _ids(piece: pa.RecordBatch, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row and the offset of each text's."""
    data, offsets = utf8(piece.column("ids"))
    kind = _kind(table)
    return np.frombuffer(data.tobytes(), kind).astype(np.int64), offsets // kind.itemsize


def _id_windows(batches: Iterator[pa.RecordBatch], table: PieceTable) -> Iterator[np.ndarray]:
    """Windows of ``WINDOW`` + 1 ids through all texts in a row; the last id of each is the first of the next.

    The last window is filled up with ends.
    """
    rest = np.array([_END])
    for piece in pieces(batches, "ids", ID_BYTES):
        stream = np.append(rest, _ids(piece, table)[0])
        count = (len(stream) - 1) // WINDOW
        rest = stream[count * WINDOW:]
        if count:
            yield np.column_stack([stream[:count * WINDOW].reshape(-1, WINDOW), stream[WINDOW:count * WINDOW + 1:WINDOW]])
    if len(rest) > 1:
        yield np.pad(rest, (0, WINDOW + 1 - len(rest)), constant_values=_END)[None]


def _word_chances(model: AttentionModel, ids: np.ndarray, offsets: np.ndarray, distributions: np.ndarray,
                  firsts: np.ndarray) -> np.ndarray:
    """log10 of the chance of each word, and of each text's end, after all before it.

    A word ends where the next piece can only start another one. That chance
    belongs to the word, and the next word's first piece is taken as given to
    be a first one; so the chances of all words at one place add up to one.
    """
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    chances, first = model.log10_chances(np.append(_END, ids[:-1]), ids, texts, distributions, firsts)
    begins = np.flatnonzero(firsts[ids])
    chances[begins] -= first[begins]
    later = np.setdiff1d(begins, offsets[:-1], assume_unique=True)
    chances[later - 1] += first[later]
    return np.add.reduceat(chances.astype(np.float64), begins)


def _mixed(chance: Column, share: Column) -> Column:
    return F.log10(CONTEXT_WEIGHT * F.pow(F.lit(10.0), F.greatest(chance, F.lit(-300.0))) + (1 - CONTEXT_WEIGHT) * share)


def count_words(texts: DataFrame) -> DataFrame:
    """``hash, n``: how often each word occurs in the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=8 << 20):
            values, n = np.unique(_words(piece)[-1], return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": values.view(np.int64), "n": n})

    return texts.select("text").mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def train_attention(texts: DataFrame, table: PieceTable) -> AttentionModel:
    """A model that learned from all windows of the texts, which may be cut into ``ids`` already.

    The driver trains on about ``TASK_WINDOWS`` of them. If there are more,
    tasks go on from its weights through all windows, about as many at once, and
    the mean of their weights is the model. What reaches the driver does not grow.
    """
    cut = texts if "ids" in texts.columns else documents.stored(cut_texts(texts, table), "text-ids")
    shared = texts.sparkSession.sparkContext.broadcast(astuple(table))
    size = cut.agg(F.sum(F.octet_length("ids"))).first()[0] or 0
    count = size // _kind(table).itemsize // WINDOW

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for windows in _id_windows(batches, PieceTable(*shared.value)):
            yield pa.RecordBatch.from_arrays([as_lists(windows.ravel(), np.arange(len(windows) + 1) * (WINDOW + 1),
                                                       pa.int32())], ["ids"])

    # Some texts with more windows than are needed, and of these windows as many as are.
    some = cut.where(F.pmod(F.xxhash64("ids"), F.lit(max(1, count // (4 * TASK_WINDOWS)))) == 0).select("ids")
    first = (some.mapInArrow(split, "ids array<int>").orderBy(F.xxhash64("ids")).limit(TASK_WINDOWS).toArrow()["ids"]
             .combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, WINDOW + 1))
    model = AttentionModel.start(np.bincount(first.ravel(), minlength=len(table.scores)))
    if len(first):
        model.train(first)
    return _trained_further(model, cut, table) if count > TASK_WINDOWS else model


def _shares(blocks: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """The windows in shares of ``size``; the last one may be smaller."""
    held = np.zeros((0, WINDOW + 1), np.int64)
    for block in blocks:
        held = np.concatenate([held, block])
        while len(held) >= size:
            yield held[:size]
            held = held[size:]
    if len(held):
        yield held


def _trained_further(model: AttentionModel, cut: DataFrame, table: PieceTable) -> AttentionModel:
    """The mean of models that went on from ``model``, one through each share of the windows.

    Their distributions are learned from all windows together. A task adds up
    the weights of its shares, so that only one sum leaves it.
    """
    shared, most = cut.sparkSession.sparkContext.broadcast((astuple(table), model.w)), TASK_WINDOWS

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        distributions = AttentionModel(weights).distributions()
        total, count = 0, 0
        for windows in _shares(_id_windows(batches, PieceTable(*vocabulary)), most):
            own = AttentionModel({name: x.copy() for name, x in weights.items()})
            targets = own.train_further(windows, distributions, BATCH, LATER_RATE)
            own.w["logits"] = targets.T / np.float32(len(windows))  # their mean, like that of the weights, is what is needed
            total = total + len(windows) * np.concatenate([x.ravel() for x in own.w.values()]).astype(np.float64)
            count += len(windows)
        if count:
            offsets = np.append(np.arange(0, len(total), _ROW_WEIGHTS), len(total))
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.arange(len(offsets) - 1), pa.int32()), "n": np.full(len(offsets) - 1, count),
                "weights": as_lists((total / count).astype(np.float32), offsets, pa.float32())})

    def average(part: pa.Table) -> pa.Table:
        n = part["n"].to_numpy()
        weights = part["weights"].combine_chunks().flatten().to_numpy().reshape(len(n), -1)
        mean = (n / n.sum()) @ weights
        return pa.table({"part": part["part"][:1], "n": [n.sum()], "weights": as_lists(mean.astype(np.float32), np.array([0, len(mean)]),
                                                                       pa.float32())})

    learned = cut.select("ids").mapInArrow(learn, "part int, n bigint, weights array<float>")
    parts = learned.groupBy("part").applyInArrow(average, "part int, n bigint, weights array<float>").toArrow().sort_by("part")
    flat = parts["weights"].combine_chunks().flatten().to_numpy()
    ends = np.cumsum([x.size for x in model.w.values()])
    learned = {name: x.reshape(model.w[name].shape).copy()
               for name, x in zip(model.w, np.split(flat, ends[:-1]), strict=True)}
    targets = learned["logits"].T * parts["n"][0].as_py()
    mean = AttentionModel({**learned, "logits": model.w["logits"]})
    mean.learn_distributions(targets)
    return mean


def score_texts(docs: DataFrame, training: Column, table: PieceTable) -> DataFrame:
    """``doc_id, text_key, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    ``training`` says which rows to learn from. Scores are log10 of a text's
    chance. A null or wordless text is an end only. Repeated rows get the same
    scores. ``docs`` needs ``doc_id``, ``text`` and what ``training`` reads.
    """
    spark = docs.sparkSession
    learned = documents.keyed(docs.where(training))
    counts = documents.stored(count_words(learned), "word-counts")
    ends = learned.count()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    below = total + SMOOTHING * (distinct + 1)
    frequent = counts.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).toPandas()
    keys = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    keys, known = keys[order], frequent["n"].to_numpy(np.int64)[order]
    training = F.coalesce(training, F.lit(False)).alias("training")
    cut = documents.stored(cut_texts(documents.keyed(docs.withColumn("_training", training), "_training"), table), "text-ids")
    model = train_attention(cut.where("_training"), table)
    shared = spark.sparkContext.broadcast((astuple(table), model.w, keys, known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, keys, known = shared.value
        table, model = PieceTable(*vocabulary), AttentionModel(weights)
        distributions, firsts = model.distributions(), table.first_pieces()
        firsts[_END] = True
        for piece in pieces(batches, "ids", ID_BYTES):
            ids, offsets = _ids(piece, table)
            begins = np.flatnonzero(firsts[ids])
            is_word = ids[begins] != _END
            data, at = spelled(table, ids, np.append(begins, len(ids)))
            words = span_hashes(prefix_hashes(data), at[:-1][is_word] + 1, at[1:][is_word])
            before = np.searchsorted(begins, offsets) - np.arange(len(offsets))
            number = np.diff(before)
            count = np.zeros(len(words), np.int64)
            if len(keys):
                at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                count = np.where(keys[at] == words, known[at], 0)
            text = np.repeat(np.arange(len(number)), number)
            base = np.bincount(text, np.where(count > 0, np.log10((count + SMOOTHING) / below), 0), len(number))
            rare = np.flatnonzero(count == 0)
            chance = _word_chances(model, ids, offsets, distributions, firsts)
            share = np.insert(count, before[1:], ends) / max(total, 1)
            mixed = np.log10(CONTEXT_WEIGHT * 10.0**np.maximum(chance, -300) + (1 - CONTEXT_WEIGHT) * share)
            mixed[rare + text[rare]] = 0  # scored with their counts below
            scores = np.add.reduceat(mixed, before[:-1] + np.arange(len(number)))
            others = pa.StructArray.from_arrays([pa.array(words[rare].view(np.int64)), pa.array(chance[rare + text[rare]])],
                                                ["hash", "chance"])
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), pa.array(number + 1),
                 pa.array(np.bincount(text, count > 0, len(number)).astype(np.int64) + (ends > 0)),
                 pa.array(base + np.log10((ends + SMOOTHING) / below)), pa.array(scores),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, before), pa.int32()), others)],
                ["doc_id", "text_key", "n_tokens", "known", "base", "score", "rare"])

    scored = documents.stored(cut.drop("_training").mapInArrow(
        score, "doc_id bigint, text_key bigint, n_tokens bigint, known bigint, base double, score double, "
               "rare array<struct<hash: bigint, chance: double>>"), "text-scores")
    documents.discard(cut)
    row = F.xxhash64("doc_id", "text_key")
    rare = scored.dropDuplicates(["doc_id", "text_key"]).select(row.alias("row"), F.inline("rare"))
    n = F.coalesce("n", F.lit(0))
    sums = rare.join(counts, "hash", "left").groupBy("row").agg(
        F.sum((n > 0).cast("bigint")).alias("rare_known"), F.sum(F.log10((n + SMOOTHING) / below)).alias("rare_base"),
        F.sum(_mixed(F.col("chance"), n / max(total, 1))).alias("rare_score"))
    return (scored.drop("rare").withColumn("row", row).join(sums, "row", "left")
            .select("doc_id", "text_key", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("bigint").alias("train_tokens"),
                    (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
                    (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score")))


def language_scores(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Scores of all documents by models that a tenth of them, the held-out ones, took no part in."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    table = PieceTable.from_file(model_path(folder))
    scored = score_texts(documents.read(spark, tables_dir, "documents"), ~held_out, table)
    return scored.drop("text_key").withColumn("held_out", held_out)
