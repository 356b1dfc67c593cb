"""Passages that say the same words over and over, found exactly and cut down to one round.

A run is a stretch of consecutive words in which words one period apart are
equal, as long as it can be and at least four periods and six words long. Any
such run holds three neighbouring multiples of its period, so only places on that
grid are looked at, and of those only the ones whose words are equal one, two and
three periods on. How far each reaches to both sides is answered by a grammar of
the texts (:mod:`eventflow.llm.recompression`); texts without such places need none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm import documents
from eventflow.llm.recompression import Grammar
from eventflow.llm.text_arrays import NOT_SPACE, pieces, take_runs, utf8, word_spans

LEAST_ROUNDS = 4
LEAST_WORDS = 6
_PLACES = 1 << 20  # grid places looked at together

RUNS_SCHEMA = "doc_id bigint, text_key bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"


def _grid(words: np.ndarray, first: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Places and periods at which a run may stand, and the texts they are in."""
    periods = counts // LEAST_ROUNDS
    text = np.repeat(np.arange(len(counts)), periods)
    period = take_runs(np.ones_like(periods), periods)
    places = (counts[text] - 1) // period - 2
    block = (np.cumsum(places) - 1) // _PLACES
    for some in np.split(np.arange(len(text)), np.flatnonzero(np.diff(block)) + 1):
        own, q = (np.repeat(values[some], places[some]) for values in (text, period))
        at = first[own] + take_runs(np.zeros_like(some), places[some]) * q
        for k in (1, 2, 3):
            same = words[at] == words[at + k * q]
            own, q, at = own[same], q[same], at[same]
        if len(at):
            yield own, at, q


def periodic_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Text, start, length and period of all runs, ordered so by text, start and period.

    ``words`` has the numbers of all texts' words in a row, ``counts`` the number
    of words of each text. Starts count from the start of the text.
    """
    first = np.cumsum(counts) - counts
    texts = np.zeros(len(counts), bool)
    for own, *_ in _grid(words, first, counts):
        texts[own] = True
    texts = np.flatnonzero(texts)
    if not len(texts):
        return np.zeros((4, 0), np.int64)

    counts = counts[texts]
    begins = np.cumsum(counts + 1) - counts
    row = np.zeros(counts.sum() + len(texts) + 1, np.int64)
    row[take_runs(begins, counts)] = words[take_runs(first[texts], counts)] + 1
    onward, back = Grammar(row), Grammar(row[::-1])
    found = []
    for own, at, q in _grid(row, begins, counts):
        end = at + q + onward.extensions(at, at + q)
        start = at - back.extensions(len(row) - at - q, len(row) - at)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * q)
        found.append(np.unique(np.stack([own, start, end, q])[:, long], axis=1))
    own, start, end, q = np.unique(np.concatenate(found, axis=1), axis=1)
    # The same stretch also repeats with multiples of its period; the smallest one comes first.
    new = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(own)]
    own, start, end, q = own[new], start[new], end[new], q[new]
    order = np.lexsort((q, start))
    return np.stack([texts[own], start - begins[own], end - start, q])[:, order]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each text's runs, and its words with only the first round of every run kept, joined by single spaces.

    Gives ``doc_id, text_key, n_words, runs, text`` for every row of ``docs``,
    which needs ``doc_id`` and ``text``; further columns are left out. Words are
    what stands between white space, numbered from 0. Null, empty and blank texts
    have no words and no runs, and an empty table gives no rows.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            data, offsets = utf8(piece.column("text"))
            starts, ends, before = word_spans(data, offsets, NOT_SPACE)
            counts = np.diff(before)
            letters = pa.py_buffer(data[NOT_SPACE[data]])
            spans = pa.py_buffer(np.append(0, np.cumsum(ends - starts)).astype(np.int32))
            words = pa.Array.from_buffers(pa.string(), len(starts), [None, spans, letters])
            text, start, length, period = periodic_runs(
                words.dictionary_encode().indices.to_numpy().astype(np.int64), counts)

            drops = np.zeros(len(starts) + 1, np.int64)
            np.add.at(drops, before[text] + start + period, 1)
            np.add.at(drops, before[text] + start + length, -1)
            kept = np.cumsum(drops[:-1]) == 0
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(kept))[before].astype(np.int32),
                                             words.filter(pa.array(kept)))
            runs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)],
                                              ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(counts) + 1)).astype(np.int32), runs)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("text_key"), pa.array(counts), runs,
                 pc.binary_join(lists, " ")], ["doc_id", "text_key", "n_words", "runs", "text"])

    return documents.keyed(docs).mapInArrow(find, RUNS_SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """For each row: how many runs it has, its longest one, and checksums of all runs and of the text without repeats.

    Of equally long runs the one with the smallest start, then period, counts.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = collapse_runs(docs).withColumn("longest", longest)
    length, start, period = (F.col(f"longest.{name}") for name in ("length", "col2", "col3"))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-start).alias("start"), length.alias("length"),
        (-period).alias("period"), F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
