"""Compare a Spark result with the same definition run in DuckDB."""

import datetime
import decimal
import math
import os

import duckdb

SHOP_TABLES = ("shop_events", "landing_lines", "hour_ranges", "reminder_slots")


def duck_rows(sql, data_dir):
    con = duckdb.connect()
    for name in SHOP_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    con.close()
    return cols, rows


def _norm(v, digits):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalize(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_sort_key)


def assert_same(df, sql, data_dir, digits=6):
    """Spark DataFrame ``df`` and DuckDB ``sql`` give the same multiset of rows."""
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = normalize([tuple(r) for r in df.collect()], digits)
    want = normalize(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
