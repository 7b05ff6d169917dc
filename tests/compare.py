"""Result comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("dicom_raw", "dicom_landing", "tag_dictionary", "series_type_rules", "vendor_config", "dose_levels",
          "protocol_targets", "station_registry")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def normalized(rows, ordered=False):
    out = [tuple(norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=key)


def assert_same(spark_rows, duck_rows, ordered=False):
    a = normalized(spark_rows, ordered)
    b = normalized(duck_rows, ordered)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"spark {x} != duckdb {y}"
