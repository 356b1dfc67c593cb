"""Periodic runs against a plain search of all stretches."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from eventflow.llm import periodic_runs
from eventflow.llm.recompression import Grammar


def plain_runs(words):
    """Every stretch with equal words ``q`` apart that no neighbour extends, with its smallest period only."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = end - q + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def made_words(draw):
    """Made-up words with runs of many kinds, some inside others."""
    words = []
    while len(words) < draw.randint(0, 80):
        part = [draw.choice("abcdefgh"[:draw.choice([1, 2, 8])]) for _ in range(draw.randint(1, 7))]
        words += part * draw.choice([1, 1, 4, 5, 9]) + part[:draw.randint(0, 3)]
    return words


def test_extensions_of_places():
    draw = random.Random(1)
    for _ in range(40):
        row, pairs = [0], []
        for _ in range(draw.randint(1, 5)):
            words = [ord(w) for w in made_words(draw)] or [1]
            pairs += [sorted(draw.sample(range(len(row), len(row) + len(words) + 1), 2)) for _ in range(50)]
            row += [*words, 0]
        a, b = np.array(pairs).T
        for i, j, length in zip(a, b, Grammar(np.array(row)).extensions(a, b), strict=True):
            assert row[i:i + length] == row[j:j + length] and 0 not in row[j:j + length]
            assert row[j + length] == 0 or row[i + length] != row[j + length]


@pytest.mark.parametrize("places", [50, 1 << 20])
def test_runs_match_a_plain_search(monkeypatch, places):
    monkeypatch.setattr(periodic_runs, "_PLACES", places)
    draw = random.Random(2)
    texts = [made_words(draw) for _ in range(400)]
    found = periodic_runs.periodic_runs(np.array([ord(w) for t in texts for w in t]), np.array([len(t) for t in texts]))
    assert [tuple(r) for r in found.T.tolist()] == [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]


def test_texts_of_all_kinds(spark):
    draw = random.Random(3)
    texts = [" \t".join(made_words(draw)) + "\n" for _ in range(40)]
    texts += [None, "", " \n ", "one", "é " * 3000, "na na na na na na BATMAN", "x" * 50_000, texts[0],
              " ".join(f"w{i % 700}" for i in range(9000))]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, "a b a b a b a b", 0), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int").repartition(3)
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        expected.append((doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
                         *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, kept))))
    assert sorted(map(tuple, periodic_runs.run_report(docs).collect()), key=str) == sorted(expected, key=str)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
