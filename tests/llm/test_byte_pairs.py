"""Byte-pair ids against the tokenizer run over whole texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from eventflow.llm import byte_pairs
from eventflow.llm.text_arrays import utf8

PARTS = ["a", "b", "é", "ß", "'s", "'t", "'", "’", " ", "  ", "\n", "\t", " ", " ", " ", "　", "日本", "。", "1",
         "23", "!", "<|endoftext|>", "<|end", "of", "text|>", "\u0085", "\x1c", "\x0b", "\x7f", "😀", "ll", " the"]


@pytest.fixture(scope="module")
def definition():
    return byte_pairs.read_tokenizer(byte_pairs.tokenizer_path())


@pytest.fixture(scope="module")
def encoder(definition):
    return byte_pairs.Encoder(definition)


def ids_of(encoder, texts):
    return [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_ids_agree_wherever_chunks_are_cut(encoder):
    draw = random.Random(3)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 60))) for _ in range(3000)]
    data, offsets = utf8(pa.array(texts))
    starts = byte_pairs.chunk_starts(data, offsets, chunk_bytes=8)
    known = [(a, b) for a, b in zip(starts, np.append(starts[1:], len(data)), strict=True) if draw.random() < 0.5]
    draw.shuffle(known)
    chunk_ids = ids_of(encoder, [data[a:b].tobytes().decode() for a, b in known])
    ids, ends = encoder.encode(data, offsets, np.array([a for a, _ in known]), np.array([b - a for a, b in known]),
                               np.concatenate(chunk_ids), np.array([len(c) for c in chunk_ids]))
    assert len(known) > 500
    assert [ids[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)] == ids_of(encoder, texts)


def test_cuts_follow_the_content():
    draw = random.Random(4)
    passage = "".join(draw.choices("abcdefgh é", k=3000))
    found = []
    for before in ("", "Something else stands before it. "):
        data, offsets = utf8(pa.array(["another text", before + passage]))
        starts = byte_pairs.chunk_starts(data, offsets, chunk_bytes=64) - offsets[1] - len(before)
        found.append(set(starts[starts > 100].tolist()))
    assert found[0] == found[1] and len(found[0]) > 10


def test_documents_of_all_kinds(spark, definition, encoder):
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]
    shared = " ".join(draw.choices(words, k=900))
    texts = [shared, shared, "x" + shared, shared[1000:] + " end", " ".join(draw.choices(words, k=30_000)), None, "", "  \n ",
             "a" * 20_000, "日本語" * 3000, "<|endoftext|> and more", "short", "short"]
    made = [(i, text, "own") for i, text in enumerate(texts)] + [(0, shared, "own"), (None, shared, "own"), (None, None, None)]
    docs = spark.createDataFrame(made, "doc_id bigint, text string, ids string").repartition(3)
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, definition, chunk_bytes=256), definition).collect()
    expected = [(i, ids, text or "") for (i, text, _), ids in
                zip(made, ids_of(encoder, [text or "" for _, text, _ in made]), strict=True)]
    key = str
    assert sorted([(r["doc_id"], r["ids"], r["text"]) for r in found], key=key) == sorted(expected, key=key)
    assert byte_pairs.shared_chunks(byte_pairs.documents.keyed(docs), definition, 256).count() > 5
    assert byte_pairs.encode_texts(docs.limit(0), definition).count() == 0


def test_ids_that_form_no_text(spark, definition, encoder):
    rows = spark.createDataFrame([([0xE9, 0], 1), (None, 2)], "ids array<int>, n int")
    found = {r["n"]: r["text"] for r in byte_pairs.decode_ids(rows, definition).collect()}
    assert found == {1: encoder.tokenizer.decode([0xE9, 0], skip_special_tokens=False), 2: ""}


def test_report_gives_checksums(spark, small_dir, encoder):
    texts = byte_pairs.documents.read(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = set()
    for row, ids in zip(texts, ids_of(encoder, [r["text"] or "" for r in texts]), strict=True):
        decoded = encoder.tokenizer.decode(ids, skip_special_tokens=False)
        expected.add((row["doc_id"], len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                      hashlib.sha256(decoded.encode()).hexdigest()))
    assert {tuple(r) for r in byte_pairs.encoding_report(spark, small_dir).collect()} == expected
