"""Operators on small made-up rows against plain computations, odd rows included."""

from __future__ import annotations

import gzip
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from eventflow.llm import (components, decontamination, digests, documents, licenses, piece_encoding, repeated_text,
                           sharding, shingle_join, text_scores, toxicity, warc)
from eventflow.llm.suffix_sort import Suffixes

SCHEMA = "doc_id bigint, text string, found string, n bigint"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, and null, empty, blank, repeated and very long ones."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(400)]

    def text(n):
        return " ".join(draw.choices(words, k=n))

    shared = text(40)
    texts = [text(draw.randint(1, 120)) for _ in range(30)]
    long = text(150)
    near = long.split()
    near[20] = "other"
    texts += [long, long, " ".join(near), shared + " " + text(20), text(15) + " " + shared.upper().replace("É", "é"), shared, None, "",
              "  \n ", "x", "ab " * 400, text(9000), "▁ odd  \t text\n"]
    made = [(i, t, None, 1) for i, t in enumerate(texts)]
    return made + [made[3], (None, "no id", "x", None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85)])
def test_near_equal_groups_match_all_pairs(docs, rows, nothing, size, percent):
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = shingle_join.near_equal_groups(docs, size, percent).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), group[i]) for i in sets}
    assert sum(a != b for a, b in group.items()) >= 2
    assert shingle_join.near_equal_groups(nothing).count() == 0


def test_one_shingle_in_common_joins_no_candidate_groups(spark):
    # Made-up sets: 10 groups of near copies; one set of each group has a rare shingle in common with one of the next.
    sets = [(10 * group + copy, [1000 * group + k for k in range(100) if k != copy] + [-group - copy] * (copy < 2))
            for group in range(10) for copy in range(4)]
    ordered = shingle_join._ordered(spark.createDataFrame(sets, "set_key bigint, shingles array<bigint>"), 85)
    groups = {}
    for r in shingle_join._grouped(ordered, 85).select("set_key", "group").collect():
        groups.setdefault(r["group"], set()).add(r["set_key"])
    assert sorted(map(sorted, groups.values())) == [[10 * group + copy for copy in range(4)] for group in range(10)]


@pytest.mark.parametrize("percent", [50, 70, 80, 85, 95])
def test_linked_sets_share_a_run_of_rare_shingles(spark, percent):
    draw, sets, pairs = random.Random(percent), [], []
    while len(pairs) < 150:  # made-up sets, as different as a link allows
        union = draw.sample(range(10_000), draw.randint(2, 60))
        shared = -(-len(union) * percent // 100)
        border = draw.randint(shared, len(union))
        if shared < len(union):
            pairs.append((len(sets), len(sets) + 1))
            sets += [(len(sets), sorted(union[:border])), (len(sets) + 1, sorted(union[:shared] + union[border:]))]
    rows = [(key, len(own), own) for key, own in sets]
    found = shingle_join._rare_runs(spark.createDataFrame(rows, "set_key bigint, size int, shingles array<bigint>"), percent)
    runs = {}
    for r in found.collect():
        runs.setdefault(r["set_key"], set()).add(r["run"])
    assert all(runs[a] & runs[b] for a, b in pairs)


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(60)) for c in "abcd")
    kept = [(1, one, "x"), (4, three, "x"), (None, four, "x"), (6, "", "x"), (7, "", "x"), (8, "alone", "x")]
    texts = [*kept, (1, one, "x"), (2, one + " more", "x"), (None, one, "x"), (3, two, "x"), (3, two + " more", "x"),
             (4, three, "x"), (None, four, "x"), (None, four + " more", "x"), (6, "", "x"), (8, "alone", "x")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string").repartition(3)
    found = shingle_join.one_of_each_group(docs)
    assert found.columns == docs.columns
    found = [(r["doc_id"], r["text"].removesuffix(" more"), r["lang"]) for r in found.collect()]
    assert sorted(found, key=str) == sorted([*kept, (3, two, "x")], key=str)


def test_stages_keep_columns_of_any_name(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "train", lambda docs, labels: None)
    monkeypatch.setattr(toxicity, "score", lambda docs, model: documents.keyed(docs).selectExpr(
        "doc_id", "text_key", "if(text like 'rude%', 1D, 0D) as score"))
    passage, item, before, after = (" ".join(f"{c}{i}" for i in range(60)) for c in "abcd")
    own = (5, 6, "k", "r", "s")
    texts = [(1, passage, *own), (2, "rude", *own), (3, passage, *own), (4, "x " + item, *own), (5, "fine", *own),
             (6, f"{before} {passage} {after}", *own), (7, None, *own)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, text_key int, _doc_id int, kept string, row string, "
                                        "`a.b` string")
    items = spark.createDataFrame([("i", item)], "item_id string, text string")
    for stage in (lambda d: toxicity.without_toxic(d, None), shingle_join.one_of_each_group, repeated_text.without_repeats,
                  lambda d: decontamination.clean_documents(d, items)):
        docs = stage(docs)
        assert docs.schema.names == ["doc_id", "text", "text_key", "_doc_id", "kept", "row", "a.b"]
    found = {r[0]: tuple(r)[1:] for r in docs.collect()}
    assert {i: texts[1:] for i, texts in found.items()} == dict.fromkeys((1, 5, 6, 7), own)
    assert found[1][0] == passage and found[6][0] == f"{before}  {after}" and found[7][0] is None


def test_large_groups_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)
    base = [f"w{i}" for i in range(60)]
    texts = [(i, " ".join(base[:i % 50] + [f"new{i}"] + base[i % 50:])) for i in range(40)]
    found = shingle_join.near_equal_groups(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r["component_id"] for r in found} == {0}


def test_repeats_match_a_scan_of_all_windows(docs, rows, nothing):
    seen, expected = set(), {}
    for i, text, *_ in sorted({r for r in rows if r[0] is not None}):
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                removed[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        expected[i] = bytes(c for c, r in zip(data, removed, strict=True) if not r)
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeated_text.remove_repeats(docs).collect()}
    assert found.pop(None) == b"no id"
    assert found == expected
    assert repeated_text.remove_repeats(nothing).count() == 0
    assert repeated_text.without_repeats(docs).columns == docs.columns


def test_phrases_shorter_than_a_repeat_are_not_sorted(spark, monkeypatch):
    sorted_runs, sort = [], repeated_text._repeated_windows

    def counted(runs, length):
        sorted_runs.append(runs.count())
        return sort(runs, length)

    monkeypatch.setattr(repeated_text, "_repeated_windows", counted)
    draw = random.Random(3)
    phrase = "a phrase that many texts have, each in surroundings of its own"
    texts = [(i, f" {phrase} ".join("".join(draw.choices("abcdefgh ", k=200)) for _ in range(3))) for i in range(20)]
    found = repeated_text.remove_repeats(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in found} == dict(texts)
    assert sorted_runs == [0]


def test_texts_are_cut_into_runs_once(spark):
    cuts = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            cuts.add(batch.num_rows)
            yield batch

    texts = spark.createDataFrame([(i, f"{i} " * 200) for i in range(30)], "doc_id bigint, text string")
    repeated_text.repeated_stretches(texts.mapInArrow(counted, texts.schema)).count()
    assert cuts.value == 2 * 30  # once for the runs, once for the bytes of those that are sorted


def test_common_phrases_differ_by_their_surroundings(spark):
    phrase, draw = "a phrase of many texts, 40 bytes or more", random.Random(5)
    texts = [(i, "".join(draw.choices("abcdefgh ", k=80)) + phrase + "".join(draw.choices("abcdefgh ", k=80)))
             for i in range(3000)]
    runs = repeated_text._runs(documents.keyed(spark.createDataFrame(texts, "doc_id bigint, text string")), 100)
    filed = repeated_text._sides(runs, 100).groupBy("anchor").count()
    assert filed.where("count > 1").count() == 0


def test_suffixes_sort_as_bytes_do():
    data = np.frombuffer(bytes(random.Random(2).choices(b"ab", k=600)), np.uint8)
    starts = np.arange(0, 560, 3)
    order = Suffixes(data, starts, 40).order(np.array([0, 50]))
    text = data.tobytes()
    for a, b in ((0, 50), (50, len(starts))):
        assert order[a:b].tolist() == sorted(range(a, b), key=lambda i: text[starts[i]:starts[i] + 40])


def test_benchmark_passages(spark, docs, rows, nothing):
    passage = rows[33][1].split()
    items = [("a", " ".join(passage[5:20])), ("b", passage[0] + ", " + passage[1]), ("c", None), ("d", "never seen"),
             ("a", " ".join(passage[5:20]))]
    items = spark.createDataFrame([(*x, 0) for x in items], "item_id string, text string, n_words int")
    found = {r["doc_id"]: r for r in decontamination.find_benchmark_passages(docs, items).collect()}
    assert found[33]["items"] == ["a", "b"] and found[33]["n_hit"] == 17
    assert found[34]["items"] == ["a", "b"] and found[35]["items"] == ["a", "b"]
    assert found[36]["n_words"] == found[36]["n_hit"] == 0 and found[36]["items"] == []
    assert decontamination.find_benchmark_passages(docs, items.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.clean_documents(nothing, items).count() == 0


def test_pieces_restore_every_text(docs, rows):
    table = piece_encoding.PieceTable.from_file(piece_encoding.model_path())
    encoded = piece_encoding.encode_texts(docs, table)
    restored = piece_encoding.decode_pieces(encoded, table).collect()
    assert {r["doc_id"]: r["text"] for r in restored} == {i: t or "" for i, t, *_ in rows}
    assert all(not r["pieces"] for r in restored if not r["text"])


def test_pieces_are_those_of_the_models_own_encoder(rows):
    from sentencepiece import SentencePieceProcessor

    path = piece_encoding.model_path()
    table, model = piece_encoding.PieceTable.from_file(path), SentencePieceProcessor(model_file=path)
    encoder, chance = piece_encoding.Encoder(table), random.Random(5)
    texts = ["", " ", "a  b", "\u2460 \u2460  x", "\x00\n\r\t", "sch\u00f6nheit \u4f60\u597d", *[t or "" for _, t, *_ in rows]]
    texts = [t for t in texts if "\u2581" not in t]  # the model's own encoder takes it for a space and loses it
    texts += [fill * n for n in range(40) for fill in (" ", "a", "ab", "=", "x  ", "\u00e9")]
    texts += [" " * n + "word" + " " * n for n in range(40)]
    whole = [model.id_to_piece(i).replace("\u2581", " ") for i in range(300, model.get_piece_size())]
    texts += whole + ["".join(chance.choices(whole, k=4)) for _ in range(5000)]
    texts += ["".join(chance.choices("aeinorst", k=chance.randint(1, 30))) for _ in range(5000)]
    ids, offsets = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == model.encode(texts)


def test_shards_are_stable_and_slots_have_no_gaps(docs, rows, nothing):
    found = sharding.assign_shards(docs, "doc_id", 4).collect()
    assert len(found) == len(rows)
    for shard in range(4):
        own = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in found)
    assert sharding.assign_shards(nothing, "doc_id", 4).count() == 0


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (3, None)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r["node"]: r["component"] for r in found} == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}


def test_toxic_words_are_learned(spark, nothing):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    texts, labels = [], []
    for i in range(400):
        own = draw.choices(words, k=25)
        if i % 4 == 0:  # "gnarl" stands for an insult in these made-up texts
            own[draw.randrange(25)] = "gnarl"
        texts.append((i, " ".join(own)))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame([*texts, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame(labels[:300], "doc_id bigint, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))
    assert scores[900] == scores[901] < toxicity.THRESHOLD
    plain = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.score(docs, plain).where("score between 0 and 1").count() == 402
    assert toxicity.without_toxic(nothing, labels).count() == 0


def test_ordinary_texts_are_counted_however_few_are_toxic(spark, monkeypatch):
    counted, count = {}, toxicity._counts

    def watched(texts):
        counted.update(texts.groupBy("toxic").count().collect())
        return count(texts)

    monkeypatch.setattr(toxicity, "_counts", watched)
    monkeypatch.setattr(toxicity, "SAMPLE_TEXTS", 100)
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(400)], "doc_id bigint, text string")
    toxicity.train(docs, docs.selectExpr("doc_id", "int(doc_id % 20 = 0) toxic"))
    assert counted[0] == 100 and 0 < counted[1] <= 20


def test_fingerprints_follow_edits(docs, nothing):
    ranks = digests.level_ranks(documents.keyed(docs))
    draw = random.Random(4)
    one, other = (" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(500)) for _ in range(2))
    a, b, c, same, empty = digests.fingerprints(pa.array([one, one[:2000] + other[2000:], other, one, ""]), ranks)
    assert a == same and empty == "" and digests.likeness(a, empty) == 0 and digests.likeness(empty, empty) == 1
    assert digests.likeness(a, b) > 0.5 > 0.2 > digests.likeness(a, c)
    made = digests.add_fingerprints(docs, ranks, {"text": "print"})
    assert made.columns == ["doc_id", "found", "n", "print"] and made.count() == docs.count()


def test_entropy_levels_match_their_definition():
    data = np.frombuffer(bytes(random.Random(1).choices(b"aab c", k=300)), np.uint8)
    for at, level in enumerate(digests.entropy_levels(data)):
        n = np.bincount(data[at:at + digests.WINDOW])
        n = n[n > 0]
        assert abs(level - (n * np.log2(n)).sum() / (digests.WINDOW * np.log2(digests.WINDOW)) * (digests.LEVELS - 1)) < 1.1


def test_web_records_refer_to_their_response(spark):
    page = b"<html><head><title>A &amp; B</title></head><p>One<br>two <script>x</script><a href='/n'>three</a></p></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    headers = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Payload-Digest", "sha1:X")]
    made = spark.createDataFrame([(headers, block), (headers, None), ([("WARC-Type", "request")], b""), (None, b"")],
                                 warc.SCHEMA)
    about, text, *others = warc.derive_records(made).collect()
    assert len(others) == 2 and bytes(others[1]["block"]) == b""
    assert bytes(text["block"]).decode() == "One\ntwo three"
    assert b"source-payload-digest: sha1:X\r\n" in about["block"] and b"title: A & B\r\noutlink: /n\r\n" in about["block"]
    fields = [(h["name"], h["value"]) for h in text["headers"]]
    assert dict(fields)["WARC-Refers-To"] == "<urn:uuid:1>"
    assert list(warc.parse(warc.serialise(fields, bytes(text["block"])) * 2)) == [(fields, bytes(text["block"]))] * 2


@pytest.mark.parametrize("head", [
    "<head><title>T</title>", "<head><title>T</title></head>", "<head><title>T", "<title>T <b>U</b></title>",
    "<HEAD><meta charset=utf-8><style>p {}</style><title>T</title><script>x</script>"])
def test_pages_keep_their_text_whatever_their_head_leaves_out(head):
    assert warc.page_text(f"<html>{head}<body><header>Top</header><p>All of the page.</p>") == "Top\nAll of the page."


PAGE = b"<title>T</title><p>All of</p><p>the page.</p>"


@pytest.mark.parametrize(("fields", "body", "text"), [
    ("Content-Type: text/html\r\nContent-Encoding: gzip", gzip.compress(PAGE[:20]) + gzip.compress(PAGE[20:]), "All of\nthe page."),
    ("Content-Type: text/html\r\nContent-Encoding: deflate", zlib.compress(PAGE), "All of\nthe page."),
    ("Content-Type: text/html\r\nContent-Encoding: deflate", zlib.compress(PAGE, wbits=-15), "All of\nthe page."),
    ("Content-Type: text/html\r\nContent-Encoding: gzip", PAGE, "All of\nthe page."),
    ("Content-Type: text/html\r\nTransfer-Encoding: chunked", b"14\r\n" + PAGE[:20] + b"\r\n19;x=y\r\n" + PAGE[20:] + b"\r\n0\r\n\r\n",
     "All of\nthe page."),
    ("Content-Type: text/html\r\nTransfer-Encoding: chunked", PAGE, "All of\nthe page."),
    ("Content-Type: text/plain", b"if a <b> c:\n  d", "if a <b> c:\n  d"),
    ("Server: s", PAGE, "All of\nthe page."),
    ("Server: s", b"\x89PNG\r\n\0\0", None),
    ("Content-Type: image/png", b"\x89PNG\r\n", None),
    ("Content-Type: text/html\r\nContent-Encoding: br", b"\x0b\x02\x80", None)])
def test_text_is_read_however_its_body_was_sent(fields, body, text):
    block = b"HTTP/1.1 200 OK\r\n" + fields.encode() + b"\r\n\r\n" + body
    about, *converted = warc.derive({"WARC-Type": "response"}, block)
    assert f"source-payload-digest: {warc.digest(body)}\r\n".encode() in about["block"]
    assert [record["block"].decode() for record in converted] == ([] if text is None else [text])


def test_licences_come_from_the_nearest_directory(spark):
    files = [("LICENSE", "The MIT License (MIT)\n..."), ("a/b/COPYING", "Licensed under CC BY 4.0."), ("a/x.py", "code"),
             ("a/b/c/y.py", None), ("a/b/z.py", "# Licensed under the Apache License, Version 2.0.\ncode"), (None, "text")]
    found = licenses.scan_licences(spark.createDataFrame(files, "path string, text string"))
    found = {r["path"]: (r["licence"], r["declared_in"]) for r in found.collect()}
    assert found == {"LICENSE": ("MIT", "LICENSE"), "a/b/COPYING": ("CC-BY-4.0", "a/b/COPYING"), "a/x.py": ("MIT", ""),
                     "a/b/c/y.py": ("CC-BY-4.0", "a/b"), "a/b/z.py": ("Apache-2.0", "a/b/z.py"), None: (None, None)}


def test_licence_texts_and_headers_of_several_lines_are_found(spark):
    def text(name):
        return (licenses.TEXTS / f"{name}.txt").read_text("utf-8")

    def comment(name):
        return "".join(f"# {line}\n" for line in text(name).splitlines())

    code = "".join(f"value_{i} = compute(value_{i - 1}, {i})\n" for i in range(300))
    names = ["GPL-3.0-only", "GPL-2.0-only", "LGPL-2.1-only", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC"]
    files = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some One\n\n{text(name)}", name) for name in names]
    files += [("h/gpl.py", comment("GPL-3.0-or-later.header") + code, "GPL-3.0-or-later"),
              ("h/mit.py", code + comment("MIT") + code, "MIT"), ("h/code.py", code, None), ("MIT/a/b.py", code, "MIT"),
              ("h/line.md", "This page and all of its pictures are ours. Licensed under CC BY 4.0. Write to us for more.",
               "CC-BY-4.0"), ("h/prose.md", "Some people think that the MIT license is a short one to read.", None),
              ("h/mit.txt", "one two mit mit mit mit six seven eight nine ten eleven twelve more words than that", None)]
    found = licenses.scan_licences(spark.createDataFrame([f[:2] for f in files], "path string, text string")).collect()
    assert {r["path"]: r["licence"] for r in found} == {path: name for path, _, name in files}


def test_text_scores_count_every_token(docs, rows, monkeypatch):
    monkeypatch.setattr(text_scores, "FREQUENT_WORDS", 20)
    monkeypatch.setattr(text_scores.AttentionModel, "train", lambda self, windows: None)
    table = piece_encoding.PieceTable.from_file(piece_encoding.model_path())
    training = docs["doc_id"] % 2 == 0
    texts = {i: re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for i, t, *_ in rows}
    counts = {}
    for i, own in texts.items():
        if i is not None and i % 2 == 0:
            for word in own:
                counts[word] = counts.get(word, 0) + 1
    total, distinct = sum(counts.values()), len(counts)
    for r in text_scores.score_texts(docs, training, table).collect():
        own = [counts.get(word, 0) for word in texts[r["doc_id"]]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(c > 0 for c in own), total)
        assert r["base_score"] == pytest.approx(sum(np.log10((c + 0.1) / (total + 0.1 * (distinct + 1))) for c in own))
        assert r["score"] < 0


def test_attention_learns_from_all_windows(docs, monkeypatch):
    monkeypatch.setattr(text_scores, "TASK_WINDOWS", 100)
    train = text_scores.AttentionModel.train  # the first share is left out, which takes long

    monkeypatch.setattr(text_scores.AttentionModel, "train",
                        lambda self, windows, **more: train(self, windows, **more) if more else None)
    table = piece_encoding.PieceTable.from_file(piece_encoding.model_path())
    texts = documents.keyed(docs)
    model = text_scores.train_attention(texts, table)
    before = text_scores.AttentionModel.start(np.ones(len(table.scores))).w["embed"]
    learned = set(np.flatnonzero((model.w["embed"] != before).any(axis=1)).tolist())
    ids, _ = piece_encoding.Encoder(table).encode(pa.array([" ".join(r["text"].lower().split()) for r in texts.collect()]))
    assert len(set(ids.tolist()) - learned) < 0.05 * len(set(ids.tolist()))  # ends of streams fill no window


def test_further_training_costs_what_its_windows_hold():
    draw = np.random.default_rng(4)
    starts = draw.integers(0, 50, (600, 1))
    windows = (starts + np.arange(33)) % 50  # every id is followed by the next one
    model = text_scores.AttentionModel.start(np.bincount(windows.ravel(), minlength=80))
    before, distributions = {name: x.copy() for name, x in model.w.items()}, model.distributions()

    def likelihood():
        ids = windows[:50].ravel()
        texts = np.repeat(np.arange(50), 33)
        return model.log10_chances(ids[:-1], ids[1:], texts[:-1], model.distributions(), np.ones(80, bool))[0].mean()

    first = likelihood()
    shares = model.train_further(windows, distributions, 10, 0.01)
    assert shares.sum(axis=1) == pytest.approx(np.bincount(windows[:, 1:].ravel(), minlength=80), rel=1e-3)
    assert (model.w["embed"][50:] == before["embed"][50:]).all()
    assert (model.w["embed"][:50] != before["embed"][:50]).any(axis=1).all()
    model.learn_distributions(shares)
    assert np.isfinite(model.w["logits"]).all()
    assert likelihood() > first + 0.02


def test_attention_learns_where_texts_end(docs, monkeypatch):
    seen = []
    monkeypatch.setattr(text_scores.AttentionModel, "train", lambda self, windows: seen.append(windows))
    table = piece_encoding.PieceTable.from_file(piece_encoding.model_path())
    text_scores.train_attention(documents.keyed(docs), table)
    assert np.count_nonzero(seen[0][:, 1:] == 2) > 0.5 * docs.count()  # </s>
    assert not (seen[0] == 1).any()  # <s> is never to be expected


def test_words_are_cut_as_the_encoder_does(spark):
    words = ["one", "naïve", "a▁b", "▁", "\x00x", "漢字漢字", "🙂🙂", "one", "ﬁne", "é", "½"]  # made up for the test
    table = piece_encoding.PieceTable.from_file(piece_encoding.model_path())
    texts = spark.createDataFrame([(1, "  ".join(words)), (2, ""), (3, "one\ttwo")], "doc_id int, text string").coalesce(1)
    rows = {r["doc_id"]: np.frombuffer(r["ids"], np.uint16) for r in text_scores.cut_texts(texts, table).collect()}
    encoder = piece_encoding.Encoder(table)
    for i, text in [(1, " ".join(words)), (2, ""), (3, "one two")]:
        assert rows[i].tolist() == [*encoder.encode(pa.array([text]))[0].tolist(), 2]
