"""Session, visitor-table, lateness and spike jobs on made-up rows with results worked out by hand or plainly."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from eventflow.operators import lateness, orders, revenue, sessions, spikes
from eventflow.operators.windows import pane_counts, sliding_segments
from eventflow.plans import visitor_table

VISITS = "session_id string, behavior string, item_id bigint, ts timestamp"


def at(seconds):
    return dt.datetime(2024, 3, 5) + dt.timedelta(seconds=seconds)


def test_paths_go_on_across_blocks(spark):
    rows = [("a", "P", 5, at(10)), ("a", "p", 4, at(10)), ("a", "P", 4, at(10)), ("a", "C", 4, at(11)), ("a", "P", 4, at(95)),
            ("a", "P", 4, at(86_400)), ("A", "P", 1, at(0)), ("", "P", 1, at(0))]
    found = sessions.page_paths(spark.createDataFrame(rows, VISITS), block_seconds=60).collect()
    assert sorted((r["session_id"], r["step"], r["item_id"], r["dwell_seconds"]) for r in found) == [
        ("A", 1, 1, None), ("a", 1, 4, 0), ("a", 2, 5, 85), ("a", 3, 4, 86_305), ("a", 4, 4, None)]


def test_one_session_with_most_rows_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("crawler").alias("session_id"), F.lit("P").alias("behavior"), F.col("id").alias("item_id"),
                                      F.timestamp_seconds(F.col("id") * 7).alias("ts"))
    found = sessions.page_paths(rows)
    assert found.where("step = item_id + 1").count() == 20_000
    assert found.agg(F.sum("dwell_seconds")).first()[0] == 7 * 19_999
    per_task = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) > 1 or found.rdd.getNumPartitions() == 1


def test_funnel_matches_a_plain_walk(spark):
    draw = random.Random(4)
    rows = [(str(draw.randint(1, 300)), draw.choice("PpCcBbF"), 1, at(draw.randint(0, 9) + 86_400 * draw.choice([0, 0, 1])))
            for _ in range(1500)] + [("", "P", 1, at(0))]
    expected = {}
    for session in {r[0] for r in rows if r[0]}:
        own = [(r[3], r[1].lower()) for r in rows if r[0] == session]
        reached, steps = at(-1), []
        for code in "pcb":
            times = [t for t, c in own if c == code and t >= reached]
            if not times:
                break
            reached = min(times)
            steps.append(code)
        counts = expected.setdefault(min(own)[0].date(), [0, 0, 0, 0])
        for k in range(len(steps) + 1):
            counts[k] += 1
    found = sessions.purchase_funnel(spark.createDataFrame(rows, VISITS)).collect()
    assert {r["day"]: list(r)[1:] for r in found} == expected


def test_rows_behind_the_watermark(spark):
    hour = 3600
    rows = [("d/1/a", 1, 1, at(100)), ("d/1/a", 2, 1, at(hour + 20)), ("d/1/a", 3, 2, at(200)),  # late: the hour was closed
            ("d/1/b", 1, 3, at(300)),  # another file of the same delivery saw nothing yet
            ("d/2/a", 1, 1, at(400)), ("d/2/a", 2, 4, at(hour + 5)), ("c.csv", 1, 5, at(50)), ("d/2/a", 3, 4, at(60))]
    marked = lateness.with_lateness(spark.createDataFrame(rows, "file_name string, line_no bigint, user_id bigint, ts timestamp"),
                                    hour)
    late = {(r["file_name"], r["line_no"]) for r in marked.where("late").collect()}
    assert late == {("d/1/a", 3), ("d/2/a", 1), ("d/2/a", 3)}
    found = {r["window_end"]: tuple(r)[1:] for r in lateness.visitors_and_late_rows(marked).collect()}
    assert found == {at(hour): (3, 3, 2), at(2 * hour): (2, 0, 0)}


def test_spike_against_a_day_with_empty_windows(spark):
    # Two clicks an hour for 30 hours with one hour left out, then 20 clicks at once.
    times = [h * 3600 + m for h in range(30) if h != 12 for m in (0, 1800)] + [30 * 3600 + 7] * 20
    clicks = spark.createDataFrame([("A", at(t)) for t in times] + [("B", at(30 * 3600))] * 50, "province string, ts timestamp")
    segments = sliding_segments(pane_counts(clicks, "ts", 5, ["province"]), 3600, 5, ["province"])
    found = spikes.spikes(segments, ["province"], 5).collect()
    # The 20 clicks are in the windows that end 10 s after the hour and up to an hour less 5 s later; the last
    # two of the day before are still there at first. B has no day before.
    assert [tuple(r) for r in found] == [("A", at(30 * 3600 + 10), at(31 * 3600 + 5), 21, 2.0)]


def test_orders_and_payments(spark):
    from decimal import Decimal as D

    items = spark.createDataFrame([(1, D("2.50")), (1, D("2.50")), (2, D("9.00")), (None, D("1.00"))], "order_id bigint, price decimal(18,2)")
    paid = spark.createDataFrame([(1, D("6.00"), "x"), (1, D("6.00"), "x"), (1, D("-1.00"), "y"), (3, D("4.00"), "z")],
                                 "order_id bigint, amount decimal(18,2), raw string")
    assert {tuple(r) for r in orders.reconcile_payments(items, paid).collect()} == {
        (1, D("5.00"), D("5.00"), D("0.00")), (2, D("9.00"), None, D("-9.00")), (3, None, D("4.00"), D("4.00"))}
    day = dt.date(2024, 3, 5)
    sold = spark.createDataFrame([(day, "app", D("5.00")), (day, "app", D("-2.00")), (day, "", D("-1.00"))],
                                 "day date, channel string, amount decimal(18,2)")
    assert {tuple(r) for r in revenue.revenue_by_channel(sold).collect()} == {
        (day, "app", D("5.00"), D("-2.00"), D("3.00")), (day, "", D("0.00"), D("-1.00"), D("-1.00"))}


def test_visitor_table_changes_in_whole_versions(spark, tmp_path, monkeypatch):
    def lines(folder, *visits):
        return spark.createDataFrame([(f"{folder}/f", n, f"{u},1,1,P,{t},s") for n, (u, t) in enumerate(visits)] + [(f"{folder}/f", 99, "bad")],
                                     "file_name string, line_no bigint, line string")

    def counts(location):
        return {int(r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp()): r["uv"]
                for r in visitor_table.read_visitor_counts(spark, location).collect()}

    first, second = lines("d1", (1, 10), (2, 20), (1, 3700)), lines("d2", (1, 30), (3, 40), (9, 7300))
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    assert counts(a) == {}
    assert visitor_table.add_lines(spark, first, "d1", a)
    before = visitor_table.read_visitor_counts(spark, a)
    assert counts(a) == {3600: 2, 7200: 1}

    # A run that breaks off before it is published changes nothing for readers, and can be repeated.
    monkeypatch.setattr(visitor_table, "publish_version", lambda *_: 1 / 0)
    try:
        visitor_table.add_lines(spark, second, "d2", a)
    except ZeroDivisionError:
        pass
    monkeypatch.undo()
    assert counts(a) == {3600: 2, 7200: 1}
    assert visitor_table.add_lines(spark, second, "d2", a) and not visitor_table.add_lines(spark, second, "d2", a)
    assert counts(a) == {3600: 3, 7200: 1, 10_800: 1}
    assert before.count() == 2  # a reader from before the run still reads its version
    assert visitor_table.add_new_deliveries(spark, second.unionByName(first), b) == 2
    assert visitor_table.add_new_deliveries(spark, second.unionByName(first), b) == 0
    assert counts(b) == counts(a)


def test_file_names_come_as_written(spark, tmp_path):
    from eventflow.sources.text_files import read_text_lines

    folder = tmp_path / "in put"
    (folder / "a b").mkdir(parents=True)
    for name in ("a b/x y+1%.txt", "é.txt"):
        (folder / name).write_text("one\r\ntwo\n")
    found = read_text_lines(spark, str(folder)).collect()
    assert sorted(map(tuple, found)) == [(f, line) for f in ("a b/x y+1%.txt", "é.txt") for line in ("one", "two")]
