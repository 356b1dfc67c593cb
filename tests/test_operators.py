"""Operators on small hand-built rows, including odd ones, against brute force."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.functions import split_fields, visitor_slot, visitor_slot_py
from eventflow.operators import fraud, logins, running, traffic, windows, words

UTC = dt.timezone.utc


def ts(seconds: float) -> dt.datetime:
    return dt.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def test_split_keeps_leading_and_inner_empty_fields(spark):
    rows = [("a,,b,,",), (",a",), (",,",), ("",), ("x",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string")
           .select(split_fields(F.col("v"), ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [], [""], ["x"]]


def test_slot_hash_known_values(spark):
    ids = [1, 12, 543462, 9223372036854775807, -5]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id long")
           .select(visitor_slot("id")).collect()]
    assert got[:4] == [49, 3872, 82289086, 86019295]
    assert got == [visitor_slot_py(i) for i in ids]


def test_sliding_windows_match_spark_window(spark):
    rng = random.Random(7)
    rows = [(ts(1_700_000_000 + rng.randint(0, 20_000)), rng.choice("abc")) for _ in range(400)]
    df = spark.createDataFrame(rows, "ts timestamp, k string")
    expected = (df.groupBy(F.window("ts", "100 seconds", "5 seconds"), "k").count()
                .select(F.col("window.end").alias("window_end"), "k", "count"))
    for block in (100, 300, 86400):
        got = windows.sliding_count(df, "ts", 100, 5, ["k"], block_seconds=block)
        assert Counter(got.collect()) == Counter(expected.collect())


def test_sliding_small_case_by_hand(spark):
    rows = [(ts(1), "/a"), (ts(2), "/a"), (ts(3), "/b"), (ts(6), "/b"), (ts(4), "/c"), (ts(7), "/d")]
    views = traffic.url_views_sliding(spark.createDataFrame(rows, "ts timestamp, url string"))
    top = traffic.top_pages(views)
    got = {(r.window_end, r.url): r.views for r in top.collect()}
    assert got[(ts(5), "/a")] == 2 and got[(ts(10), "/b")] == 2 and got[(ts(15), "/d")] == 1
    assert (ts(10), "/d") not in got  # rank 4 of its window (a=2, b=2, c=1, d=1)


def test_one_click_gives_720_windows(spark):
    df = spark.createDataFrame([(ts(7), "north")], "ts timestamp, province string")
    got = fraud.clicks_by_province(df).collect()
    assert len(got) == 720 and {r.clicks for r in got} == {1}
    assert min(r.window_end for r in got) == ts(10) and max(r.window_end for r in got) == ts(3605)


def test_running_aggregates_with_tiny_chunks_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(seq, rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 0, 3, 5, 7, 10])) for seq in range(300)]
    df = spark.createDataFrame(rows, "seq long, key long, value long")
    got = {r.seq: r.running_sum for r in running.running_sum(df, "key", "seq", "value", chunk_rows=7).collect()}
    concat = {r.seq: r.contents for r in running.running_concat(df, "key", "seq", "value", chunk_rows=5).collect()}
    avgs = {(r.key, r.run_no): (r.last_seq, r.avg)
            for r in running.count_window_average(df, "key", "seq", "value", chunk_rows=4).collect()}
    totals, seen, runs = defaultdict(int), defaultdict(list), defaultdict(list)
    want_avg = {}
    for seq, key, value in rows:
        if value is not None:
            totals[key] += value
            seen[key].append(str(value))
            runs[key].append((seq, value))
            if len(runs[key]) % 3 == 0:
                last = runs[key][-3:]
                want_avg[(key, len(runs[key]) // 3)] = (last[-1][0], sum(v for _, v in last) / 3)
        assert got[seq] == totals[key]
        assert concat[seq] == "Contains_" + " _ ".join(seen[key])
    assert avgs == want_avg


def test_known_keyed_example(spark):
    rows = [(0, 10, 6), (1, 20, 2), (2, 10, 1), (3, 30, 7), (4, 10, 8), (5, 30, 7), (6, 20, 4), (7, 10, 9), (8, 30, 1)]
    df = spark.createDataFrame(rows, "seq long, key long, value long")
    sums = [r.running_sum for r in running.running_sum(df, "key", "seq", "value").orderBy("seq").collect()]
    assert sums == [6, 2, 7, 7, 15, 14, 6, 24, 15]
    texts = [r.contents for r in running.running_concat(df, "key", "seq", "value").orderBy("seq").collect()]
    assert texts[4] == "Contains_6 _ 1 _ 8" and texts[8] == "Contains_7 _ 7 _ 1"
    avgs = sorted((r.key, r.avg) for r in running.count_window_average(df, "key", "seq", "value").collect())
    assert avgs == [(10, 5.0), (30, 5.0)]


def test_row_numbers_in_time_chunks(spark):
    rng = random.Random(5)
    rows = [(f"f{rng.randint(0, 3)}", i, ts(rng.randint(0, 30)), rng.choice("xy")) for i in range(200)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, ts timestamp, k string")
    got = running.row_numbers(df, ["k"], ["ts", "file_name", "line_no"], running.time_chunk("ts", 2), "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("ts", "file_name", "line_no")))
    assert Counter(got.collect()) == Counter(want.select(*got.columns).collect())


def test_click_cap_tags(spark):
    # Made-up clicks of one user and ad: 102 on one day, 1 on the next.
    base = 1_704_067_200  # midnight UTC
    rows = [("f", i, 7, 9, "p", "c", ts(base + i)) for i in range(102)] + [("f", 500, 7, 9, "p", "c", ts(base + 86400))]
    df = spark.createDataFrame(rows, "file_name string, line_no long, user_id long, ad_id long, "
                                     "province string, city string, ts timestamp")
    tagged = fraud.tag_clicks(df, chunk_seconds=10)
    got = Counter(r.status for r in tagged.collect())
    assert got == Counter({"pass": 101, "alert": 1, "drop": 1})
    alert = fraud.blacklist_alerts(tagged).collect()
    assert len(alert) == 1 and alert[0].line_no == 100


def test_login_pairs(spark):
    # Made-up login outcomes: (user, outcome, second).
    rows = [(1, "fail", 0), (1, "fail", 1), (1, "fail", 2), (2, "fail", 0), (2, "success", 1), (2, "fail", 2),
            (3, "fail", 0), (3, "fail", 3), (4, "fail", 58), (4, "fail", 61), (5, "FAIL", 0), (5, "fail", 1)]
    data = [(u, o, ts(1_700_000_000 + s), ts(1_700_000_100 + s), "h", f"{u},ip,{o},{s}") for u, o, s in rows]
    data.append(data[0])  # an exact repeat of a shipped row counts once
    df = spark.createDataFrame(data, "user_id long, outcome string, ts timestamp, received_at timestamp, "
                                     "host string, raw string")
    got = sorted((r.user_id, r.first_fail_time - 1_700_000_000, r.last_fail_time - 1_700_000_000)
                 for r in logins.consecutive_failures(df, bucket_seconds=60).collect())
    assert got == [(1, 0, 1), (1, 1, 2)]


def test_words_and_tokens(spark):
    # Made-up messages, including odd separators and a decomposed accent.
    rows = [(0, 0, ts(1), "a,,b,,"), (0, 1, ts(2), ",a"), (0, 2, ts(3), ",,"), (0, 3, ts(4), ""),
            (1, 0, ts(5), "café,café,a")]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, value string")
    tokens = words.tokenize(df)
    assert tokens.count() == 9
    counts = {r.word: r["count"] for r in words.word_count(tokens).collect()}
    assert counts == {"a": 3, "": 3, "b": 1, "café": 1, "café": 1}
    running_counts = [r["count"] for r in words.running_word_count(tokens).where("word = 'a'")
                      .orderBy("kafka_offset", "kafka_partition").collect()]
    assert sorted(running_counts) == [1, 2, 3]


def test_slot_hash_over_many_ids(spark):
    rng = random.Random(11)
    ids = [0, 9, 10, 99, 100, 10 ** 18 - 1, 10 ** 18, 9223372036854775807, -9223372036854775808, -1, -10]
    ids += [rng.randint(0, 10 ** rng.randint(1, 18)) for _ in range(500)]
    ids += [rng.randint(-(10 ** 12), 0) for _ in range(50)]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id long").select(visitor_slot("id")).collect()]
    assert got == [visitor_slot_py(i) for i in ids]


def test_pairs_and_rendered_text(spark):
    from eventflow.operators.transforms import pair_with, render_text

    df = spark.createDataFrame([("amber", 3), ("cedar", 5)], "word string, n long")
    assert [tuple(r) for r in pair_with(df, "word").collect()] == [("amber", 1), ("cedar", 1)]
    assert [r.text for r in render_text(df, "%s=%d", "word", "n").collect()] == ["amber=3", "cedar=5"]


def test_date_times_do_not_roll_over(spark):
    from eventflow.functions import parse_datetime
    from eventflow.operators.ingest import ORDER_TIME_PATTERN

    texts = ["2024-03-05 10:00:00", "2024-02-30 12:00:00", "2024-03-05 25:61:00", "2024-03-05 10:00:60",
             "2024/03/05 10:00:00", "2024-03-05", "2024-02-29 23:59:59"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_datetime("t", ORDER_TIME_PATTERN, (1, 2, 3, 4, 5, 6), "+08:00")).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False, False, True]
    assert got[0] == ts(1709604000)  # 10:00 at UTC+8 is 02:00 UTC


def test_text_lines_keep_inner_cr_and_empty_lines(spark, tmp_path):
    from eventflow.sources.text_files import read_text_lines

    folder = tmp_path / "files"
    (folder / "a").mkdir(parents=True)
    # Made-up file contents with an inner CR, a CR before the line break and empty lines.
    (folder / "a" / "one.csv").write_bytes("x\ry\r\n\nz\n\n".encode("utf-8"))
    (folder / "two.txt").write_bytes("café\tné\n".encode("utf-8"))
    got = sorted((r.file, r.line) for r in read_text_lines(spark, str(folder)).collect())
    assert got == sorted([("a/one.csv", "x\ry"), ("a/one.csv", ""), ("a/one.csv", "z"), ("a/one.csv", ""),
                          ("two.txt", "café\tné")])
