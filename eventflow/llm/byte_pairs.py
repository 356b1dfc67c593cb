"""Byte-pair encoding of texts that share passages, and decoding.

Texts are cut where a rolling hash of the last few bytes says so. The cuts
follow the content, so a passage that stands in many texts gives the same
chunks in all of them, wherever it begins. Each chunk that occurs more than once
is encoded a single time and its ids go back to every text that has it.

A cut may fall inside a word. The words that the edge of a reused chunk cuts
through, and those outside such chunks, are encoded from the text itself. A word
here reaches from white space to the next white space that follows other
characters; the encoder never joins anything across that place, so both sides
agree there, and the ids are those of the whole text encoded at once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import documents
from eventflow.llm.flags import flag_table, flagged
from eventflow.llm.text_arrays import as_lists, pieces, prefix_hashes, span_hashes, take_runs, utf8

TOKENIZER_FILE = "byte_bpe_50k.json"

#: Bytes that the rolling hash looks at.
ROLLING_BYTES = 16
#: One place in so many is a cut, which makes this the mean length of a chunk in bytes.
CHUNK_BYTES = 1024
#: A cut less than this behind another place that the hash picks is left out.
LEAST_BYTES = 64
#: Texts are taken in pieces of about so many bytes; an array of numbers takes eight times as much.
PIECE_BYTES = 1 << 20
#: Distinct words are encoded in texts of about so many bytes, so many texts at a time.
ROW_BYTES = 1 << 14
ROWS = 16
#: Texts that share a chunk are dealt over so many tasks when they get its ids.
SHARES = 64

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0D]] = True
# The first two bytes of three-byte characters among which there is white space.
_WIDE_SPACES = np.array([0xE19A, 0xE1A0, 0xE280, 0xE281, 0xE380])


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_bytes(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in the order of their ids, and the offset of each token.

    Byte-level vocabularies write printable bytes of Latin-1 as themselves and
    the others, in order, as the characters from U+0100 on.
    """
    written = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in written]
    value = {chr(b): b for b in written} | {chr(0x100 + i): b for i, b in enumerate(others)}
    parsed = json.loads(definition)
    texts = {i: bytes(value[c] for c in token) for token, i in parsed["model"]["vocab"].items()}
    texts |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    tokens = [texts.get(i, b"") for i in range(max(texts) + 1)]
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])


def _after_word(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space."""
    last, second, third = (data[np.maximum(at - k, 0)].astype(np.int32) for k in (1, 2, 3))
    plain = (last > 0x20) & (last < 0x7F)
    wide = (last >= 0x80) & (second != 0xC2) & ~np.isin(third << 8 | second, _WIDE_SPACES)
    return (at > 0) & (plain | wide)


def _places(size: int, *places: np.ndarray) -> np.ndarray:
    """All the places below ``size``, in order."""
    marks = np.zeros(size, bool)
    for some in places:
        marks[some] = True
    return np.flatnonzero(marks)


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at every text, and at white space that follows a character which is none."""
    at = np.flatnonzero(_WHITE[data])
    return _places(len(data), at[_after_word(data, at)], offsets[:-1][np.diff(offsets) > 0])


def chunk_starts(data: np.ndarray, offsets: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Where chunks start: at every text, and between characters where the rolling hash picks the place."""
    texts = offsets[:-1][np.diff(offsets) > 0]
    ends = np.arange(ROLLING_BYTES, len(data))
    hashes = span_hashes(prefix_hashes(data), ends - ROLLING_BYTES, ends)
    picked = ends[hashes % np.uint64(chunk_bytes) == 0]
    begin = texts[np.searchsorted(texts, picked, "right") - 1] if len(picked) else picked
    picked = picked[picked - begin >= ROLLING_BYTES]  # the hash has seen this text alone
    alone = np.diff(picked, prepend=-LEAST_BYTES) >= LEAST_BYTES
    return _places(len(data), texts, picked[alone & (data[picked] & 0xC0 != 0x80)])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


class Encoder:
    """Encodes words of many texts at once; each distinct word is encoded one time."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        _, offsets = token_bytes(definition)
        self.lengths = np.diff(offsets)

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``data[starts:ends]`` in a row, and the offset of each word's ids."""
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        lengths = ends - starts
        _, one, word = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        # A word that only shares its hash with another is encoded by itself.
        differs = (lengths != lengths[one][word]) | (np.diff(np.append(0, np.cumsum(
            data[take_runs(starts, lengths)] != data[np.minimum(take_runs(starts[one][word], lengths), len(data) - 1)]
        ))[np.append(0, np.cumsum(lengths))]) > 0)
        word[differs] = len(one) + np.arange(differs.sum())
        one = np.append(one, np.flatnonzero(differs))

        # Words that begin with white space and end without can stand one after the other in a single text.
        inner = _WHITE[data[starts[one]]] & _after_word(data, ends[one])
        order = np.argsort(~inner, kind="stable")
        first, last = starts[one][order], ends[one][order]
        text = np.where(inner[order], np.cumsum(last - first) // ROW_BYTES, len(data) + np.arange(len(order)))
        begins = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
        row, reached = data[take_runs(first, last - first)].tobytes(), np.append(0, np.cumsum(last - first))
        bounds = np.append(reached[begins], len(row)).tolist()
        ids = []
        for k in range(0, len(begins), ROWS):  # what the tokenizer returns takes far more memory than the ids
            texts = [row[a:b].decode() for a, b in pairwise(bounds[k:k + ROWS + 1])]
            ids += [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(ids)
        offsets = np.searchsorted(np.append(0, np.cumsum(self.lengths[ids])), reached)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        word = place[word]
        counts = np.diff(offsets)[word]
        return ids[take_runs(offsets[:-1][word], counts)], np.append(0, np.cumsum(counts))

    def encode(self, data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
               ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text's ids.

        ``starts`` and ``sizes`` say which chunks of ``data`` are encoded
        already; ``ids`` has their ids in a row, ``counts`` how many each has.
        """
        words = word_starts(data, offsets)
        ends = np.append(words[1:], len(data))
        # A word stays as it is if one chunk holds all of it.
        order = np.argsort(starts)
        chunk = np.searchsorted(starts[order], words, "right") - 1
        known = np.zeros(len(words), bool)
        if len(starts):
            known = (chunk >= 0) & (ends <= (starts + sizes)[order][chunk])
        new_ids, new_offsets = self.encode_words(data, words[~known], ends[~known])

        def places(run: np.ndarray, run_counts: np.ndarray, begin: np.ndarray) -> np.ndarray:
            """Where each token begins in ``data``."""
            reached = np.append(0, np.cumsum(self.lengths[run]))
            first = np.cumsum(run_counts) - run_counts
            return reached[:-1] + np.repeat(begin - reached[first], run_counts)

        at = places(ids, counts, starts)
        keep = known[np.searchsorted(words, at, "right") - 1] if len(at) else np.zeros(0, bool)
        at = np.append(at[keep], places(new_ids, np.diff(new_offsets), words[~known]))
        order = np.argsort(at, kind="stable")
        return np.append(ids[keep], new_ids)[order], np.searchsorted(at[order], offsets)


def _whole(encoder: Encoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    none = np.zeros(0, np.int64)
    return encoder.encode(*utf8(texts), none, none, none, none)


def _chunks(texts: DataFrame, chunk_bytes: int, with_bytes: bool) -> DataFrame:
    """One row for each chunk of each text: whose it is, its place and digest, and its bytes if asked for."""
    fields = {"doc_id": pa.int64(), "text_key": pa.int64(), "start": pa.int64(), "size": pa.int64(),
              "digest": pa.binary(), **({"chunk": pa.binary()} if with_bytes else {})}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE_BYTES):
            data, offsets = utf8(piece.column("text"))
            starts = chunk_starts(data, offsets, chunk_bytes)
            ends = np.append(starts[1:], len(data))
            row = pa.array(np.searchsorted(offsets, starts, "right") - 1)
            raw = data.tobytes()
            chunks = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            digests = [hashlib.blake2b(chunk, digest_size=16).digest() for chunk in chunks]
            columns = [piece.column("doc_id").take(row), piece.column("text_key").take(row),
                       pa.array(starts - offsets[row.to_numpy()]), pa.array(ends - starts), pa.array(digests, pa.binary()),
                       *([pa.array(chunks, pa.binary())] if with_bytes else [])]
            yield pa.RecordBatch.from_arrays(columns, list(fields))

    types = {pa.int64(): "bigint", pa.binary(): "binary"}
    share = F.pmod(F.hash("doc_id", "text_key"), F.lit(SHARES))
    return (texts.mapInArrow(cut, ", ".join(f"{name} {types[kind]}" for name, kind in fields.items()))
            .withColumn("share", share))


def shared_chunks(texts: DataFrame, definition: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``digest, share, ids`` of every chunk that occurs more than once, for each share of texts that has it."""
    shared = texts.sparkSession.sparkContext.broadcast(definition)  # one vocabulary file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for piece in pieces(batches, "chunk", PIECE_BYTES):
            ids, offsets = _whole(encoder, piece.column("chunk"))
            yield pa.RecordBatch.from_arrays([piece.column("digest"), piece.column("shares"),
                                              as_lists(ids.astype(np.int32), offsets, pa.int32())],
                                             ["digest", "shares", "ids"])

    repeated = (_chunks(texts, chunk_bytes, with_bytes=True).groupBy("digest")
                .agg(F.count("*").alias("n"), F.first("chunk").alias("chunk"),
                     F.bit_or(F.expr("shiftleft(1L, share)")).alias("shares"))
                .where("n > 1").select("digest", "shares", "chunk"))
    encoded = documents.stored(repeated.mapInArrow(encode, "digest binary, shares bigint, ids array<int>"), "chunks")
    return encoded.select("digest", "ids", F.explode(F.filter(
        F.sequence(F.lit(0), F.lit(SHARES - 1)), lambda share: F.getbit("shares", share) == 1)).alias("share"))


def encode_texts(docs: DataFrame, definition: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, text_key, ids``: the ids of each text; null and empty texts have none.

    ``definition`` is the content of a byte-level BPE tokenizer file. ``docs``
    needs ``doc_id`` and ``text``; further columns are left out. Every row gives
    one row, repeated rows and rows without an id too, and an empty table none.
    """
    context = docs.sparkSession.sparkContext
    texts, shared = documents.keyed(docs), context.broadcast(definition)
    known = documents.stored(
        _chunks(texts, chunk_bytes, with_bytes=False).join(shared_chunks(texts, definition, chunk_bytes), ["digest", "share"])
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "size", "ids")).alias("known")), "known-chunks")
    # Only texts that have, or may have, such chunks are moved to meet them.
    row = F.xxhash64("doc_id", "text_key").alias("row")
    flags = context.broadcast(flag_table(known.select(row), "row"))

    def encoded(piece: pa.RecordBatch, ids: np.ndarray, offsets: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("text_key"),
                                           as_lists(ids.astype(np.int32), offsets, pa.int32())], ["doc_id", "text_key", "ids"])

    def encode_alone(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for piece in pieces(batches, limit=PIECE_BYTES):
            piece = piece.filter(pa.array(~flagged(flags.value, piece.column("row").to_numpy())))
            yield encoded(piece, *_whole(encoder, piece.column("text")))

    def with_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, limit=PIECE_BYTES):
            yield piece.filter(pa.array(flagged(flags.value, piece.column("row").to_numpy()))).drop_columns("row")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for piece in pieces(batches, limit=PIECE_BYTES):
            data, offsets = utf8(piece.column("text"))
            lists = piece.column("known")
            chunks = lists.flatten()
            starts = chunks.field("start").to_numpy() + offsets[pc.list_parent_indices(lists).to_numpy()]
            counts = pc.list_value_length(chunks.field("ids")).to_numpy()
            yield encoded(piece, *encoder.encode(data, offsets, starts, chunks.field("size").to_numpy(),
                                                 chunks.field("ids").flatten().to_numpy().astype(np.int64), counts))

    schema = "doc_id bigint, text_key bigint, ids array<int>"
    texts = texts.select("*", row)
    moved = documents.join_rows(texts.mapInArrow(with_chunks, "doc_id bigint, text_key bigint, text string"), known)
    return (texts.mapInArrow(encode_alone, schema)
            .unionByName(moved.withColumn("known", F.coalesce("known", F.array())).mapInArrow(encode, schema)))


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """Add ``text``, joined from the tokens of ``ids``, to the rows; null ids give an empty text.

    Bytes that are no valid UTF-8, as single tokens can give, become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(definition))
    encoded = encoded.drop("text").withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, offsets = shared.value
        lengths = np.diff(offsets)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                ids = some.column("ids").flatten().to_numpy()
                counts = pc.list_value_length(some.column("ids")).to_numpy()
                raw = data[take_runs(offsets[ids], lengths[ids])].tobytes()
                ends = np.append(0, np.cumsum(lengths[ids]))[np.append(0, np.cumsum(counts))].tolist()
                texts = [raw[a:b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())],
                                                 [*some.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, text string")


def encoding_report(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the text decoded from them."""
    definition = read_tokenizer(tokenizer_path(folder))
    decoded = decode_ids(encode_texts(documents.read(spark, tables_dir, "documents"), definition), definition)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
