"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

JSON_COLUMNS = {"element", "value_json"}


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_text: bool):
    if value is None:
        return None
    if json_text and isinstance(value, str):
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def normalized(rows, columns, json_cols=()):
    return Counter(tuple(_norm(v, c in json_cols) for v, c in zip(r, columns)) for r in rows)


def assert_same(spark_df, con, sql: str, json_cols=()):
    columns = spark_df.columns
    got = normalized(spark_df.collect(), columns, json_cols)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    assert names == columns, f"columns differ: {names} vs {columns}"
    want = normalized(cur.fetchall(), columns, json_cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
