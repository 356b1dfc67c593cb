"""Fingerprints of texts that stay alike when parts of the text change.

A text is represented by its improbable byte windows: each window's Shannon
entropy is ranked by how rare such an entropy is in the corpus, and the rarest
window of every neighbourhood becomes a feature. Features go into a chain of
small Bloom filters, and two chains are compared by the bits they share beyond
what chance explains.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.text_arrays import pieces, prefix_hashes, span_hashes, take_runs, utf8

WINDOW = 16
NEIGHBOURHOOD = 32
FILTER_BITS = 2048
FILTER_FEATURES = 128
FEATURE_BITS = 5
#: Steps in which entropies are told apart.
LEVELS = 1 << 9

_SUMS = np.array([0, *(n * np.log2(n) for n in range(1, WINDOW + 1))])
_GAIN = np.diff(np.round(_SUMS * 1000).astype(np.int64), append=0)  # from a count of n to n + 1


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """The level of the entropy of every ``WINDOW`` bytes; higher levels are less random.

    The entropy follows from the sum of n * log(n) over the counts n of each
    byte value. From one window to the next only the counts of the byte that
    leaves and of the one that enters change.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for lag in range(1, WINDOW):
        same = data[lag:] == data[:-lag]
        before[lag:] += same
        after[:-lag] += same
    first = np.round(_SUMS * 1000).astype(np.int64)[np.bincount(data[:WINDOW])].sum()
    sums = np.append(first, first + np.cumsum(_GAIN[before[WINDOW:]] - _GAIN[after[:len(data) - WINDOW]]))
    return sums * (LEVELS - 1) // int(np.round(_SUMS[-1] * 1000))


def level_ranks(texts: DataFrame) -> np.ndarray:
    """The rank of each entropy level by its frequency over all windows of all texts, the rarest first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            starts = take_runs(offsets[:-1], np.maximum(np.diff(offsets) - WINDOW + 1, 0))
            total += np.bincount(entropy_levels(data)[starts], minlength=LEVELS)
        yield pa.RecordBatch.from_pydict({"level": np.arange(LEVELS, dtype=np.int32), "n": total})

    counts = texts.select("text").mapInArrow(count, "level int, n bigint").groupBy("level").agg(F.sum("n").alias("n"))
    totals = np.zeros(LEVELS, np.int64)
    for row in counts.collect():  # LEVELS rows
        totals[row["level"]] = row["n"]
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.lexsort((np.arange(LEVELS), totals))] = np.arange(LEVELS)
    return ranks


def _features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the chosen windows of each text, and each text's offset in them.

    A text whose windows fit one filter gives all of them, and one shorter than
    a window is one feature as a whole.
    """
    prefixes, lengths = prefix_hashes(data), np.diff(offsets)
    whole = np.flatnonzero((lengths > 0) & (lengths < WINDOW))
    texts, hashes = [whole], [span_hashes(prefixes, offsets[whole], offsets[whole + 1])]
    if len(data) >= WINDOW:
        at = np.arange(len(data) - WINDOW + 1)
        own = span_hashes(prefixes, at, at + WINDOW)
        # One number orders windows by rank, then by hash, then from left to right.
        keys = ((ranks[entropy_levels(data)].astype(np.uint64) << np.uint64(54))
                | ((own >> np.uint64(42)) << np.uint64(32)) | at.astype(np.uint64))
        windows = np.maximum(lengths - WINDOW + 1, 0)
        few = np.flatnonzero(windows < FILTER_FEATURES)
        many = np.flatnonzero(windows >= FILTER_FEATURES)
        chosen = [keys[take_runs(offsets[few], windows[few])]]
        size = 1
        while size < NEIGHBOURHOOD:  # a power of two
            keys, size = np.minimum(keys[:-size], keys[size:]) if len(keys) > size else keys, size * 2
        chosen.append(keys[take_runs(offsets[many], windows[many] - NEIGHBOURHOOD + 1)])
        places = np.unique((np.concatenate(chosen) & np.uint64(2**32 - 1)).astype(np.int64))
        texts.append(np.searchsorted(offsets, places, "right") - 1)
        hashes.append(own[places])
    texts, hashes = np.concatenate(texts), np.concatenate(hashes)
    order = np.argsort(texts, kind="stable")
    return hashes[order], np.searchsorted(texts[order], np.arange(len(lengths) + 1))


def fingerprints(texts: pa.Array, ranks: np.ndarray) -> list[str]:
    """The chain of Bloom filters of each text in base64; empty for an empty text."""
    hashes, offsets = _features(*utf8(texts), ranks)
    counts = np.diff(offsets)
    chains = -(-counts // FILTER_FEATURES)
    first = np.cumsum(chains) - chains
    filters = np.repeat(first, counts) + take_runs(np.zeros(len(counts), np.int64), counts) // FILTER_FEATURES
    bits = np.zeros((int(chains.sum()), FILTER_BITS), bool)
    for k in range(FEATURE_BITS):
        bits[filters, ((hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1)
    return [base64.b64encode(packed[a:a + n].tobytes()).decode() for a, n in zip(first, chains, strict=True)]


def likeness(one: str, other: str) -> float:
    """From 0 to 1, how many of the bits that two fingerprints could share beyond chance they do share.

    Each filter of the shorter chain counts with its best match in the longer.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = sorted((np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8)).reshape(-1, FILTER_BITS)
                   .astype(np.float32) for x in (one, other)), key=len)
    sizes, others = a.sum(axis=1), b.sum(axis=1)
    chance = np.outer(sizes, others) / FILTER_BITS
    most = np.minimum.outer(sizes, others)
    shared = np.clip((a @ b.T - chance) / np.maximum(most - chance, 1), 0, 1)
    return float(np.average(shared.max(axis=1), weights=sizes))


def add_fingerprints(rows: DataFrame, ranks: np.ndarray, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints under new names; a null text is empty.

    ``ranks`` are those of :func:`level_ranks`; fingerprints compare only under
    the same ones. Other columns stay.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    others = [c for c in rows.columns if c not in columns]
    rows = rows.select(*others, *[F.coalesce(c, F.lit("")).alias(c) for c in columns])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, next(iter(columns))):
            made = [pa.array(fingerprints(piece.column(c), shared.value), pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*[piece.column(c) for c in others], *made], [*others, *columns.values()])

    schema = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others]
    return rows.mapInArrow(digest, ", ".join([*schema, *[f"`{c}` string" for c in columns.values()]]))


def add_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add columns with the likeness of two fingerprint columns each; a null fingerprint counts as empty."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([likeness(x or "", y or "") for x, y in
                               zip(batch.column(a).to_pylist(), batch.column(b).to_pylist(), strict=True)], pa.float64())
                     for a, b in pairs.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *pairs])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    return rows.mapInArrow(compare, ", ".join([*schema, *[f"`{c}` double" for c in pairs]]))
