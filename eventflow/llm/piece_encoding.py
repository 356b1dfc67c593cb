"""Encoding texts as ids of SentencePiece pieces, and back.

The ids are those that the model's own encoder gives. It merges neighbours, the
best-ranked piece first, until none can be merged. A segmentation is the result
of that just if each two neighbours in it would be left as they are by
themselves, and every beginning of a text has exactly one. So a Viterbi
recursion finds it: the last piece of each beginning is the one that may stand
behind the last piece of what is before it.

Distinct words of a batch are segmented once, and words of equal length move
through the recursion together. Which substrings are pieces is found
beforehand, by hashes of all substrings that probe the sorted hashes of the
pieces.

A space belongs to the word after it, a text starts with one, and bytes of
characters that no piece covers have ids of their own, so that decoding returns
every text as it was. This goes for the sign U+2581 too, which the model's own
encoder takes for a space.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import documents
from eventflow.llm.text_arrays import as_lists, pieces, prefix_hashes, span_hashes, take_runs, utf8

MODEL_FILE = "piece_bpe_32k.model"
_SPACE = "▁"
#: Bytes of words that are segmented at once; a longer word is segmented alone.
_BLOCK_BYTES = 1 << 15
#: Pieces whose neighbours are looked up at once.
_AT_ONCE = 1 << 18


@dataclass
class PieceTable:
    """Pieces in the order of their ids: ``data`` has their bytes, ``scores`` say which are merged first.

    ``byte_ids`` has the id that stands for each single byte. Pieces of score
    minus infinity are never merged but can be decoded. ``model`` is the file
    that the pieces were read from, if any.
    """

    data: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    byte_ids: np.ndarray
    model: bytes = b""

    @classmethod
    def from_file(cls, path: str) -> PieceTable:
        """Read a SentencePiece BPE model with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        texts, scores, byte_ids = [], np.full(size, -np.inf), np.zeros(256, np.int64)
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[1:-1], 16)
                byte_ids[value] = i
                texts.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                texts.append(piece.replace(_SPACE, " ").encode())
                if " " not in texts[-1].decode()[1:]:
                    scores[i] = model.get_score(i)
        return cls(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]), scores, byte_ids,
                   model.serialized_model_proto())

    def first_pieces(self) -> np.ndarray:
        """Which ids can only start a word: those of pieces that begin with a space."""
        first = np.append(self.data, np.uint8(0))[self.offsets[:-1]] == 0x20
        return first & (np.diff(self.offsets) > 0)

    def space_runs(self) -> dict[int, int]:
        """The ids of pieces that consist of spaces only, by their length."""
        texts = {i: self.data[self.offsets[i]:self.offsets[i + 1]] for i in np.flatnonzero(self.first_pieces()).tolist()}
        return {len(text): i for i, text in texts.items() if (text == 0x20).all() and i != self.byte_ids[0x20]}


class Probes:
    """The sorted hashes of pieces by length, behind a table of flags that turns most other hashes away."""

    def __init__(self, table: PieceTable, wanted: np.ndarray):
        lengths = np.diff(table.offsets)
        hashes = span_hashes(prefix_hashes(table.data), table.offsets[:-1], table.offsets[1:])
        self.flags, self.by_length = np.zeros(1 << 20, bool), []
        self.flags[hashes[wanted] >> np.uint64(44)] = True
        for length in np.unique(lengths[wanted]).tolist():
            own = np.flatnonzero((lengths == length) & wanted)
            own = own[np.argsort(hashes[own])]
            self.by_length.append((length, hashes[own], own))
        self.longest = int(lengths[wanted].max(initial=1))

    def find(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and id of every piece in the bytes; ``left`` has how many bytes may follow each start."""
        prefixes, found = prefix_hashes(data), [(np.zeros(0, np.int64),) * 3]
        begins = np.flatnonzero((data & 0xC0) != 0x80)
        for length, hashes, ids in self.by_length:
            begins = begins[left[begins] >= length]
            wanted = span_hashes(prefixes, begins, begins + length)
            likely = self.flags[wanted >> np.uint64(44)]
            at, wanted = begins[likely], wanted[likely]
            place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
            hit = hashes[place] == wanted
            found.append((at[hit], np.full(np.count_nonzero(hit), length), ids[place[hit]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class Merges:
    """How pieces come about by merging, and which of them are left side by side.

    ``last[i]`` lists what stands at the end of piece ``i`` while it grows: its
    last character, then ever longer pieces up to itself; ``first[i]`` does so
    for its beginning. Both are filled up with -1.
    """

    def __init__(self, table: PieceTable):
        self.size = len(table.scores)
        lengths = np.diff(table.offsets)
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[np.argsort(-table.scores, kind="stable")] = np.arange(self.size)
        self.rank[-1] = self.size  # of no piece
        owner = np.repeat(np.arange(self.size), lengths)
        probes = Probes(table, np.isfinite(table.scores))
        start, length, part = probes.find(table.data, table.offsets[owner + 1] - np.arange(len(owner)))
        whole = owner[start]
        usable = np.isfinite(table.scores[whole])
        start, length, part, whole = (x[usable] for x in (start, length, part, whole))
        head = (start == table.offsets[whole]) & (length < lengths[whole])
        tail = (start > table.offsets[whole]) & (start + length == table.offsets[whole + 1])
        tails = dict(zip(start[tail].tolist(), part[tail].tolist(), strict=True))
        right = np.array([tails.get(cut, -1) for cut in (start + length)[head].tolist()], np.int64)
        left, whole = part[head][right >= 0], whole[head][right >= 0]
        right = right[right >= 0]
        order = np.argsort(left * self.size + right)
        self.keys, self.wholes = (left * self.size + right)[order], whole[order]

        characters = np.add.reduceat(np.append((table.data & 0xC0) != 0x80, False), table.offsets[:-1]) * (lengths > 0)
        self.last = np.full((self.size, characters.max(initial=1) + 1), -1, np.int64)
        self.first = self.last.copy()
        single = np.isfinite(table.scores) & (characters == 1)
        self.last[single, 0] = self.first[single, 0] = np.flatnonzero(single)
        self.formed = single
        for count in range(2, self.last.shape[1]):
            own = np.flatnonzero((characters[whole] == count) & self.formed[left] & self.formed[right])
            own = own[self.meet(left[own], right[own])]
            for line, part in ((self.last, right), (self.first, left)):
                line[whole[own]] = line[part[own]]
                line[whole[own], (line[part[own]] >= 0).sum(axis=1)] = whole[own]
            self.formed[whole[own]] = True
        self.known, self.answers = np.full(1 << 21, -1), np.zeros(1 << 21, bool)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that two pieces make together, or -1."""
        if not len(self.keys):
            return np.full(len(left), -1)
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.wholes[at], -1)

    def meet(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether both pieces are complete before anything is merged across the border between them."""
        out = np.zeros(len(left), bool)
        open_, i, j = np.arange(len(left)), np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        while len(open_):
            a, b = left[open_], right[open_]
            x, y = self.last[a, i], self.first[b, j]
            done = (x == a) & (y == b)
            out[open_[done]] = True
            across = self.rank[self.merged(x, y)]
            next_left = np.where(x == a, self.size, self.rank[self.last[a, i + 1]])
            next_right = np.where(y == b, self.size, self.rank[self.first[b, j + 1]])
            # of equal pieces the one further left is merged first
            go = ~done & ((next_left <= across) | (next_right < across))
            step = next_left <= next_right
            open_, i, j = open_[go], (i + step)[go], (j + ~step)[go]
        return out

    def stand(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether the two pieces are left side by side. Pairs asked for lately are remembered."""
        pairs = left * self.size + right
        slots = (pairs * 0x9E3779B97F4A7C1 >> 40) & (len(self.known) - 1)
        out = self.answers[slots]
        new = np.flatnonzero(self.known[slots] != pairs)
        pairs, own = np.unique(pairs[new], return_inverse=True)
        left, right = np.divmod(pairs, self.size)
        answers = self.merged(left, right) < 0
        answers[answers] = self.meet(left[answers], right[answers])
        out[new] = answers[own]
        _, one = np.unique(slots[new], return_index=True)  # one pair for each slot
        self.known[slots[new[one]]], self.answers[slots[new[one]]] = pairs[own[one]], out[new[one]]
        return out


class Encoder:
    def __init__(self, table: PieceTable):
        self.table, self.merges = table, Merges(table)
        self.probes = Probes(table, self.merges.formed)
        self.spaces = table.space_runs()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offset of each text's ids. An empty text has none."""
        texts = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        data, offsets = utf8(spaced)
        starts = np.flatnonzero(data == 0x20)  # every text that is not empty starts with a space
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        ids, first = self.encode_words(data, starts, np.append(starts[1:], len(data)))
        return self._join_spaces(ids, first[np.searchsorted(starts, offsets)])

    def _join_spaces(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge spaces that no word took; they come last, from left to right."""
        bare = ids == self.spaces.get(1, -1)
        begins = bare.copy()
        begins[1:] &= ~bare[:-1]
        inner = offsets[offsets < len(ids)]
        begins[inner] = bare[inner]
        starts = np.flatnonzero(begins)
        borders = np.sort(np.concatenate([starts, np.flatnonzero(~bare), [len(ids)]]))
        lengths = borders[np.searchsorted(borders, starts, "right")] - starts
        keep, ids = np.ones(len(ids), bool), ids.copy()
        for length in np.unique(lengths[lengths > 1]).tolist():
            run, own = self._space_run(length), starts[lengths == length]
            ids[own[:, None] + np.arange(len(run))] = run
            keep[own[:, None] + np.arange(len(run), length)] = False
        return ids[keep], np.append(0, np.cumsum(keep))[offsets]

    def _space_run(self, length: int) -> list[int]:
        sizes: list[int] = []
        for _ in range(length):
            sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.spaces:
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return [self.spaces[size] for size in sizes]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row, and the offset of each word's ids; equal words are segmented once."""
        _, one, word = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        blocks = np.cumsum(ends[one] - starts[one]) // _BLOCK_BYTES
        parts = [self._segment(data, starts[own], ends[own]) for own in np.split(one, np.flatnonzero(np.diff(blocks)) + 1)]
        ids, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
        first, counts = np.cumsum(sizes) - sizes, sizes[word]
        return ids[take_runs(first[word], counts)], np.append(0, np.cumsum(counts))

    def _followers(self, data: np.ndarray, begins: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pieces may end where, and the id of each, both by end and by length less 1.

        Bit ``k`` of the first is set if the piece may follow one of ``k + 1`` bytes.
        """
        start, length, ids = self.probes.find(data, left)
        found = np.full((len(data) + 1, self.probes.longest), -1, np.int32)
        found[start + length, length - 1] = ids
        one = self.merges.first[ids, 0] == ids
        lone = np.ones(len(data), bool)  # bytes of characters that are no pieces
        lone[take_runs(start[one], length[one])] = False
        found[1:][lone, 0] = self.table.byte_ids[data[lone]]
        at = np.flatnonzero(found >= 0)
        end, length = np.divmod(at, self.probes.longest)
        ids, start = found.ravel()[at].astype(np.int64), end - length - 1
        single = np.append(False, lone)[end]
        before = np.append(0, np.cumsum(np.bincount(end, minlength=len(data) + 1)))  # pieces that end before each place

        may = np.zeros(found.size, np.uint32)
        opening = np.zeros(len(data) + 1, bool)
        opening[begins] = True
        may[at[opening[start]]] = 0xFFFFFFFF
        later = np.flatnonzero(~opening[start])
        for own in np.array_split(later, len(later) // _AT_ONCE + 1):
            counts = before[start[own] + 1] - before[start[own]]
            own, counts = own[counts > 0], counts[counts > 0]
            if len(own):
                previous, piece = take_runs(before[start[own]], counts), np.repeat(own, counts)
                stands = single[previous] | single[piece]
                pairs = np.flatnonzero(~stands)
                stands[pairs] = self.merges.stand(ids[previous[pairs]], ids[piece[pairs]])
                bits = stands.astype(np.uint32) << length[previous].astype(np.uint32)
                may[at[own]] = np.bitwise_or.reduceat(bits, np.cumsum(counts) - counts)
        return may.reshape(found.shape), found

    def _segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in a row and the number of each word's ids."""
        lengths = ends - starts
        data = data[take_runs(starts, lengths)]
        begins = np.cumsum(lengths) - lengths
        left = np.repeat(begins + lengths, lengths) - np.arange(len(data))  # bytes to the end of the word
        may, found = self._followers(data, begins, left)

        cut = np.zeros(len(data) + 1, bool)
        cut[begins] = True
        for length in np.unique(lengths).tolist():
            own = begins[lengths == length]
            reach = min(self.probes.longest, length)
            back = np.zeros((len(own), length + reach), np.uint8)  # of each beginning, its last piece's length less 1
            for end in range(1, length + 1):
                fits = (may[own + end, :reach] >> back[:, end - 1:end - 1 + reach][:, ::-1]) & 1
                back[:, end + reach - 1] = fits.argmax(axis=1)
            at, column = np.full(len(own), length), np.arange(len(own))
            while len(column):
                at = at - back[column, at + reach - 1] - 1
                cut[own[column] + at] = True
                column, at = column[at > 0], at[at > 0]
        first = np.flatnonzero(cut[:-1])
        last = np.append(first[1:], len(data))
        return found[last, last - first - 1].astype(np.int64), np.diff(np.searchsorted(first, begins), append=len(first))


def model_path(folder: str | None = None) -> str:
    """The piece file in ``folder``, by default in the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id, text_key, pieces``: the ids of each text's pieces; null and empty texts have none.

    ``docs`` needs ``doc_id`` and ``text``; further columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(astuple(table))  # as large as the vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(PieceTable(*shared.value))
        for piece in pieces(batches):
            ids, offsets = encoder.encode(piece.column("text"))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), piece.column("text_key"),
                                              as_lists(ids.astype(np.int32), offsets, pa.int32())],
                                             ["doc_id", "text_key", "pieces"])

    return documents.keyed(docs).mapInArrow(encode, "doc_id bigint, text_key bigint, pieces array<int>")


def decode_pieces(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """Add ``text``, joined from ``pieces``, to the rows; null pieces give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(astuple(table))
    encoded = encoded.drop("text").withColumn("pieces", F.coalesce("pieces", F.array().cast("array<int>")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceTable(*shared.value)
        lengths = np.diff(own.offsets)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                some = batch.slice(start, 500)
                lists = some.column("pieces")
                ids, offsets = lists.flatten().to_numpy(), np.append(0, np.cumsum(pc.list_value_length(lists)))
                sizes = np.append(0, np.cumsum(lengths[ids]))
                data = own.data[take_runs(own.offsets[ids], lengths[ids])]
                ends = sizes[offsets].tolist()
                texts = [data[a + 1:b].tobytes().decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())],
                                                 [*some.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{schema}, text string")


def encoded_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """All documents as piece ids, with a checksum of the text that decoding them gives back."""
    table = PieceTable.from_file(model_path(folder))
    encoded = decode_pieces(encode_texts(documents.read(spark, tables_dir, "documents"), table), table)
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                          (documents.text_key() == F.col("text_key")).alias("restored"))
