"""What each ingestion job makes of single lines, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from eventflow.operators import ingest

EPOCH = 1_709_596_800  # 2024-03-05 00:00:00 UTC
START = dt.datetime(2024, 3, 5)

ACCEPTED = [
    (ingest.parse_user_behavior, ["user_id", "item_id", "category_id", "behavior", "ts", "session_id"], [
        (f" 1 ,+2,-3,\tpv,{EPOCH}, s 1 \r", (1, 2, -3, "pv", START, "s 1")),
        (f"1,2,3,,{EPOCH},s,more", (1, 2, 3, "", START, "s"))]),
    (ingest.parse_access_log, ["ip", "user_id", "ts", "method", "url"], [
        ("9.9.9.9 - - 05/03/2024:00:00:00 +0000 get /P/1/ 200 5", ("9.9.9.9", "-", START, "get", "/P/1/"))]),
    (ingest.parse_ad_clicks, ["user_id", "ad_id", "province", "city", "ts"], [
        (f"1,2, Añ ,,{EPOCH}", (1, 2, "Añ", "", START))]),
    (ingest.parse_order_amounts, ["day", "ts", "amount", "order_no", "user_id", "channel"], [
        ("7\t-5.5\tu\tpaid\tApp \tX\t2024-03-05 08:00:00", (START.date(), START, Decimal("-5.50"), "7", None, "App")),
        ("x\t5\t 12 \t\t\t\t2024-03-05 07:59:59\tnote", (START.date(), START - dt.timedelta(seconds=1), Decimal(5), "x", 12, ""))]),
    (ingest.parse_order_items, ["order_id", "product_name", "price"], [
        ("1, tea ,2.5 ", (1, " tea ", Decimal("2.50"))), ("", (None, None, None))]),
    (ingest.parse_order_shipping, ["order_id", "order_date", "address"], [
        ("1,2024-13-99 xx, Road 1, Town", (1, "2024-13-99 xx", " Road 1")), ("", (None, None, None))]),
]

REJECTED = [
    (ingest.parse_user_behavior, ["", "1,2,3,P,5", f"1,2,3,P,{EPOCH},", f"x,2,3,P,{EPOCH},s", f"1,2.0,3,P,{EPOCH},s", "1,2,3,P,,s",
                                  f"9223372036854775808,2,3,P,{EPOCH},s", "1,2,3,P,9223372036854775807,s"]),
    (ingest.parse_access_log, ["", "1.1.1.1 - -  05/03/2024:00:00:00 +0000 GET /", "1.1.1.1 - - 31/02/2024:00:00:00 +0000 GET /",
                               "1.1.1.1 - - 2024-03-05T00:00:00 +0000 GET /", "1.1.1.1 - - 05/03/2024:00:00:60 +0000 GET /"]),
    (ingest.parse_ad_clicks, ["", "1,2,A,B", f"1,ad,A,B,{EPOCH}", "1,2,A,B,now"]),
    (ingest.parse_order_amounts, ["", *[f"1\t{a}\t1\ts\tc\tp\t2024-03-05 08:00:00" for a in ("", "N/A", "12,50", "1.234", "+1")],
                                  *[f"1\t1\t1\ts\tc\tp\t{t}" for t in ("2024-02-30 12:00:00", "2024-03-05", "2024-03-05 25:61:00")]]),
    (ingest.parse_payments, ["#\t1\t1\ts\tc\tp\t2024-03-05 08:00:00"]),
    (ingest.parse_order_items, ["1,tea", " 1,tea,2.5", "1,tea,free", "1,tea,9.9.9", ",,"]),
    (ingest.parse_order_shipping, ["#,2024-03-05 00:00:00,a", "1,2024-03-05 00:00:00", " 1,x,a"]),
]


def table(spark, lines):
    return spark.createDataFrame([("f", n, line) for n, line in enumerate(lines)], "file_name string, line_no bigint, line string")


@pytest.mark.parametrize(("parse", "columns", "cases"), ACCEPTED, ids=lambda v: getattr(v, "__name__", ""))
def test_lines_become_typed_rows(spark, parse, columns, cases):
    found = ingest.accepted(parse(table(spark, [line for line, _ in cases])), ["line_no", *columns]).orderBy("line_no")
    assert [tuple(r)[1:] for r in found.collect()] == [row for _, row in cases]


@pytest.mark.parametrize(("parse", "lines"), REJECTED, ids=lambda v: getattr(v, "__name__", ""))
def test_bad_lines_are_set_apart(spark, parse, lines):
    parsed = parse(table(spark, lines))
    assert sorted(r["raw"] for r in ingest.rejected(parsed, "t", ingest.file_locator()).collect()) == sorted(lines)
    assert ingest.accepted(parsed, ["line_no"]).isEmpty()


def test_logins(spark):
    lines = [f" 1 ,1.1.1.1, FAIL,{EPOCH}", f"1,1.1.1.1,fail,{EPOCH},x", f"u,1.1.1.1,fail,{EPOCH}", "1,1.1.1.1,fail", "1,1,fail,"]
    log = spark.createDataFrame([(START, "a", line) for line in lines], "received_at timestamp, host string, line string")
    parsed = ingest.parse_logins(log)
    assert {tuple(r) for r in ingest.accepted(parsed, ["user_id", "outcome", "ts"]).collect()} == {(1, "FAIL", START), (1, "fail", START)}
    assert {r["raw"] for r in ingest.rejected(parsed, "login_log", ingest.login_locator()).collect()} == set(lines[2:])
