"""Drawing documents like a target, against a plain computation."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from eventflow.llm import resampling


def features(text, longest):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plainly(docs, target, share, least, seed, buckets, longest):
    def bucket(feature):
        return crc32(feature.encode()) % buckets

    seen = {row: features(row[1], longest) for row in docs}
    s = Counter(bucket(f) for row in docs for f in seen[row][1])
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = []
    for row in docs:
        n, own = seen[row]
        weight = sum(gain[bucket(f)] for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{'' if row[0] is None else row[0]}".encode()).hexdigest()[:8], 16)
        rows.append([row[0], n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[:share * len(able) // 100])}
    return sorted(((*r, ranks.get(id(r))) for r in rows), key=str)


@pytest.mark.parametrize(("share", "least", "longest"), [(25, 20, 2), (100, 1, 3), (0, 0, 1)])
def test_weights_and_ranks(spark, share, least, longest):
    draw = random.Random(2)
    words = ["".join(draw.choices("abAé1", k=draw.randint(1, 4))) for _ in range(60)]
    between = [" ", ", ", "\n", " - ", "'"]

    def text(n):
        return "".join(w + draw.choice(between) for w in draw.choices(words, k=n))

    texts = [text(draw.randint(0, 90)) for _ in range(60)] + [None, "", " .\n", "one", text(20_000), "x" * 100_000]
    rows = list(enumerate(texts)) + [(7, "a second text with the same id " * 4), (None, "without an id " * 9)]
    target = [text(30), None, "", "One two, one two"]
    docs = spark.createDataFrame([(*row, 0, 0) for row in rows], "doc_id bigint, text string, score int, _order int")
    found = resampling.resample(docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"),
                                share, least, 5, 97, longest)
    found = sorted((tuple(r[c] for c in ("doc_id", "n_words", "n_features", "weight", "score", "rank"))
                    for r in found.collect()), key=str)
    assert found == plainly(rows, target, share, least, 5, 97, longest)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "the same row again and again")] * 8, "doc_id bigint, text string")
    nothing = docs.limit(0)
    found = resampling.resample(docs, nothing, 50, 1).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4] and len(found) == 8
    assert resampling.resample(nothing, docs).count() == 0


def test_documents_like_the_target_are_drawn(spark):
    draw = random.Random(1)
    own, other = ([f"{c}{i}" for i in range(50)] for c in "ab")
    rows = [(i, " ".join(draw.choices(own if i % 4 == 0 else other, k=200))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    target = spark.createDataFrame([(" ".join(draw.choices(own, k=3000)),)], "text string")
    drawn = [r["doc_id"] for r in resampling.resample(docs, target, 20).collect() if r["rank"]]
    assert len(drawn) == 40 and sum(i % 4 == 0 for i in drawn) >= 30
