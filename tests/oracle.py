"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

TABLES = ("request_log", "search_replies", "published_reports")


def duck_connection(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v, json_cols_value=False):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        vals = []
        for c in cols:
            v = r[c]
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return cols, out


def rows_of_duck(con, sql, cols, json_cols=()):
    rel = con.sql(sql)
    names = rel.columns
    out = []
    for r in rel.fetchall():
        d = dict(zip(names, r))
        vals = []
        for c in cols:
            v = d[c]
            if c in json_cols and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def assert_same(df, con, sql, json_cols=()):
    cols, got = rows_of_spark(df, json_cols)
    want = rows_of_duck(con, sql, cols, json_cols)
    g, w = Counter(got), Counter(want)
    missing = list((w - g).elements())[:5]
    extra = list((g - w).elements())[:5]
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
    )
    return len(got)
