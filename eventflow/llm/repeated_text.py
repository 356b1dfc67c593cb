"""Removing passages that already occurred earlier in the corpus.

A byte is removed if it lies in a window of ``length`` bytes that also starts
earlier: in a document of smaller id, or further ahead in the same one. All
occurrences are judged on the texts as they came.

Sorting the suffixes at every byte of a corpus would move many times its size.
So each window is filed under an anchor, the short stretch in it with the least
hash: equal windows have equal anchors, and neighbouring windows mostly share
one. Windows under an anchor that occurs once are unique. For the others:

* Runs of windows with the same bytes as an earlier run are repeats as a whole.
* Of the rest, windows are filed again under the anchor with what lies beside it,
  about twice as long. In a large corpus many anchors occur more than once by
  chance, hardly any with their surroundings; those that do not leave here.
* Windows that remain, where a repeated passage meets different surroundings, go
  through a suffix sort among those filed together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm import documents
from eventflow.llm.suffix_sort import Suffixes
from eventflow.llm.text_arrays import all_span_hashes, pieces, prefix_hashes, span_hashes, take_runs, utf8

LENGTH = 100
ANCHOR_BYTES = 32
#: Runs of windows of one anchor that one task sorts; more are split by the windows' place around the anchor.
GROUP_RUNS = 20_000
#: Bytes of text in which anchors are looked for at once, few enough for the processor's cache.
CUT_BYTES = 1 << 16
#: Bytes of text sorted at once, few enough for the cache as well; one group is never divided.
SORT_BYTES = 1 << 17

_PLACE_BITS = 32
_ROW = ["doc_id", "text_key"]


def _reach(length: int) -> int:
    """How many bytes beside its anchor every window has on one side at least."""
    return (length - ANCHOR_BYTES) // 2


def _anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that have the same anchor.

    Returns for each run: the anchor's hash, the hash of all bytes of the run's
    windows, the text, the first window's start, the number of windows, how far
    the anchor lies behind the first start, and short hashes of the anchor with
    the bytes before it (upper half) and with those after it (lower half).
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(7))
    prefixes = prefix_hashes(data)
    low = np.uint64((1 << _PLACE_BITS) - 1)
    # The least hash in a window and, of equal ones, the leftmost: hash and place in one number.
    least = all_span_hashes(prefixes, ANCHOR_BYTES)
    least &= ~low
    least |= np.arange(len(least), dtype=np.uint64)
    width, size = length - ANCHOR_BYTES + 1, 1
    while size * 2 <= width:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    new = np.ones(len(least) + 1, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:-1])
    new[offsets[offsets < len(new)]] = True
    first = np.flatnonzero(new)
    start, end = first[:-1], first[1:]
    text = np.searchsorted(offsets, start, "right") - 1
    count = np.minimum(end, offsets[text + 1] - length + 1) - start
    inside = count > 0  # the other windows would reach into the next text
    start, text, count = start[inside], text[inside], count[inside]
    anchor = (least[start] & low).astype(np.int64)
    whole = span_hashes(prefixes, start, start + count - 1 + length)
    # Where these bytes would leave the text, no window of the run has them and the hash is not used.
    before = span_hashes(prefixes, np.maximum(anchor - _reach(length), 0), anchor + ANCHOR_BYTES)
    after = span_hashes(prefixes, anchor, np.minimum(anchor + ANCHOR_BYTES + _reach(length), len(data)))
    beside = before >> np.uint64(32) << np.uint64(32) | after >> np.uint64(32)
    return (span_hashes(prefixes, anchor, anchor + ANCHOR_BYTES), whole + (anchor - start).astype(np.uint64),
            text, start - offsets[text], count, anchor - start, beside)


def _runs(texts: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=CUT_BYTES):
            anchor, whole, text, start, count, behind, beside = _anchor_runs(*utf8(piece.column("text")), length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)), piece.column("doc_id").take(text),
                 piece.column("text_key").take(text), pa.array(start), pa.array(count, pa.int32()),
                 pa.array(behind, pa.int32()), pa.array(beside.view(np.int64))],
                ["anchor", "whole", *_ROW, "start", "windows", "behind", "beside"])

    return texts.mapInArrow(cut, "anchor bigint, whole bigint, doc_id bigint, text_key bigint, start bigint, "
                                 "windows int, behind int, beside bigint")


def _sides(runs: DataFrame, length: int) -> DataFrame:
    """Runs cut where their windows reach less far before the anchor than after it.

    Each part's ``anchor`` stands for the old one and the bytes on the far side,
    which all windows of the part have. Equal windows lie equally around their
    anchor, so that they stay together.
    """
    early = F.greatest(F.lit(0), F.least("windows", F.col("behind") - _reach(length) + 1))
    sides = F.array(*[F.struct(skip.alias("skip"), count.alias("count"), near.alias("near")) for skip, count, near in (
        (F.lit(0), early, F.shiftright("beside", 32)),
        (early, F.col("windows") - early, F.col("beside").bitwiseAND(0xFFFFFFFF) + (1 << 32)))])
    return (runs.select("*", F.inline(sides)).where("count > 0")
            .select(F.xxhash64("anchor", "near").alias("anchor"), *_ROW, (F.col("start") + F.col("skip")).alias("start"),
                    F.col("count").alias("windows"), (F.col("behind") - F.col("skip")).alias("behind")))


def _split(runs: DataFrame, length: int) -> DataFrame:
    """Runs under a very common anchor, split into bands by how far a window starts before the anchor."""
    width = length - ANCHOR_BYTES + 1
    sizes = runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    bands = F.least(F.lit(width), F.ceil(F.col("n") / GROUP_RUNS)).cast("int")
    wide = F.ceil(F.lit(width) / F.col("bands")).cast("int")
    split = (runs.join(sizes, "anchor").withColumn("bands", bands).withColumn("wide", wide)
             .withColumn("band", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
             .withColumn("skip", F.greatest(F.lit(0), F.col("behind") - (F.col("band") + 1) * F.col("wide") + 1))
             .withColumn("last", F.least(F.col("windows") - 1, F.col("behind") - F.col("band") * F.col("wide")))
             .where("skip <= last"))
    return split.select("anchor", "band", *_ROW, (F.col("start") + F.col("skip")).alias("start"),
                        (F.col("last") - F.col("skip") + 1).alias("windows"),
                        (F.col("behind") - F.col("skip")).alias("behind"))


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The sorted rows in tables of about ``SORT_BYTES`` that never cut an anchor's band in two."""
    held: list[pa.RecordBatch] = []
    for batch in pieces(batches, "bytes", SORT_BYTES):
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(c).to_numpy() for c in ("anchor", "band")])
        change = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
        if held and (key[:, 0] != [held[-1].column(c)[-1].as_py() for c in ("anchor", "band")]).any():
            change = np.append(0, change)
        if not len(change):
            held.append(batch)
            continue
        held.append(batch.slice(0, change[-1]))
        yield pa.Table.from_batches(held)
        held = [batch.slice(change[-1])]
    if held:
        yield pa.Table.from_batches(held)


def _repeated_windows(runs: DataFrame, length: int) -> DataFrame:
    """Stretches (``start``, ``end``) of the runs' windows that repeat an earlier one of the same anchor."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _whole_groups(batches):
            group = group.combine_chunks()
            data, offsets = utf8(group["bytes"])
            anchor, windows, behind, start = (group[c].to_numpy() for c in ("anchor", "windows", "behind", "start"))
            row = np.repeat(np.arange(len(windows)), windows)
            ahead = take_runs(np.zeros(len(windows), np.int64), windows.astype(np.int64))
            # Equal windows lie equally far before their anchor: only these are sorted against each other.
            changes = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
            key = changes[row] * 1024 + (behind[row] - ahead)
            order = np.argsort(key, kind="stable")
            firsts = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
            found = np.zeros(len(row), bool)
            found[order] = Suffixes(data, (offsets[row] + ahead)[order], length).repeats(firsts)
            at = np.flatnonzero(found)
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (row[at[1:]] != row[at[:-1]])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at))[:len(first)] - 1
            rows = row[at[first]]
            yield pa.RecordBatch.from_arrays(
                [group[c].combine_chunks().take(rows) for c in _ROW]
                + [pa.array(start[rows] + ahead[at[first]]), pa.array(start[rows] + ahead[at[last]] + length)],
                [*_ROW, "start", "end"])

    return (runs.repartition("anchor", "band").sortWithinPartitions("anchor", "band", *_ROW, "start")
            .mapInArrow(sort, "doc_id bigint, text_key bigint, start bigint, end bigint"))


def repeated_stretches(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, text_key, start, end``: byte ranges covered by windows that also start earlier; they may overlap."""
    if not ANCHOR_BYTES <= length <= 1000:
        raise ValueError(f"length must be from {ANCHOR_BYTES} to 1000")
    texts = documents.keyed(docs)
    runs = _runs(texts, length)
    # Counted where the runs of an anchor meet, so that the texts are cut once and nothing else has to be moved.
    shared = runs.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1").drop("n")
    runs = documents.stored(shared, "shared-anchors")

    place = F.struct(*_ROW, "start")
    earliest = documents.stored(runs.groupBy("anchor", "whole").agg(
        F.min(F.struct(*_ROW, "start", "windows", "behind", "beside")).alias("first"), F.count("*").alias("runs")), "first-runs")
    again = earliest.where("runs > 1").select("anchor", "whole", F.struct(*[f"first.{c}" for c in (*_ROW, "start")])
                                              .alias("first"))
    copies = (runs.join(again, ["anchor", "whole"]).where(~place.eqNullSafe(F.col("first")))
              .select(*_ROW, "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")))

    edges = _split(_sides(earliest.select("anchor", "first.*"), length), length)
    own = edges.groupBy(*_ROW).agg(F.collect_list(F.struct("anchor", "band", "start", "windows", "behind"))
                                   .alias("runs"))
    taken = F.transform("runs", lambda r: F.struct(
        r["anchor"], r["band"], r["start"], r["windows"], r["behind"],
        F.substring(F.col("data"), (r["start"] + 1).cast("int"), r["windows"] - 1 + length).alias("bytes")))
    # Repeated rows are one document: their runs are taken once.
    cut = (documents.join_rows(texts.dropDuplicates(_ROW), own, "inner").withColumn("data", F.col("text").cast("binary"))
           .select(*_ROW, F.inline(taken)))
    cut = cut.toDF(*_ROW, "anchor", "band", "start", "windows", "behind", "bytes")
    return copies.unionByName(documents.stored(_repeated_windows(cut, length), "repeated-windows"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Each text without the bytes that repeat: ``doc_id, text_key, n_bytes, removed, kept``.

    ``removed`` lists the maximal removed byte ranges (``start``, ``end``),
    ``kept`` is what remains, as UTF-8 bytes. A range may cut a character, so
    that ``kept`` is not valid text; with ``whole_characters``, the rest of such
    a character goes too. A null text is empty. Rows with equal id
    and text count as one document and get the same result. ``docs`` needs
    ``doc_id`` and ``text``; further columns are left out.
    """
    texts = documents.keyed(docs)
    stretches = (repeated_stretches(docs, length).groupBy(*_ROW)
                 .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("stretches")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct({"start": pa.int64(), "end": pa.int64()})
        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            removed, kept = [], []
            for i, stretches in enumerate(piece.column("stretches")):
                text = data[offsets[i]:offsets[i + 1]]
                if not stretches.is_valid:
                    removed.append([])
                    kept.append(text.tobytes())
                    continue
                starts, ends = (x.to_numpy() for x in stretches.values.flatten())
                ends = np.maximum.accumulate(ends)
                new = np.append(True, starts[1:] > ends[:-1])
                starts, ends = starts[new], ends[np.append(new[1:], True)]
                keep = np.ones(len(text), bool)
                keep[take_runs(starts, ends - starts)] = False
                if whole_characters:
                    character = np.cumsum((text & 0xC0) != 0x80) - 1
                    cut = np.zeros(len(text), bool)
                    cut[character[~keep]] = True
                    keep = ~cut[character]
                removed.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
                kept.append(text[keep].tobytes())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), pa.array(np.diff(offsets)),
                 pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                [*_ROW, "n_bytes", "removed", "kept"])

    return documents.join_rows(texts, stretches).mapInArrow(
        remove, "doc_id bigint, text_key bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, "
                "kept binary")


def repetition_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats 100-byte passages from earlier on, and a digest of what remains."""
    lengths = F.transform("removed", lambda r: r["end"] - r["start"])
    return remove_repeats(documents.read(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of ``text``; ``n_chars``, where present, follows.

    Every row stays, if need be with an empty text. Of a character that a cut
    runs through, the rest goes too.
    """
    kept = (remove_repeats(docs, whole_characters=True).where(F.size("removed") > 0).dropDuplicates(_ROW)
            .select(*_ROW, F.col("kept").cast("string").alias("kept")))
    row = F.col("row").withField("text", F.coalesce("kept", "row.text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(F.col("kept").isNull(), F.col("row.n_chars"))
                            .otherwise(F.char_length("kept").cast("bigint")))
    return documents.join_rows(documents.whole(docs), kept).select(row.alias("row")).select("row.*")
