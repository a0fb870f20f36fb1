"""Result comparison between Spark DataFrames and DuckDB queries."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import re

import duckdb

TABLES = ("raw_cases", "company_registry", "establishment_registry")


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the input tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def normalize(rows, places: int = 6):
    return [tuple(_norm(v, places) for v in r) for r in rows]


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, duck_rows, ordered: bool = False, places: int = 6):
    """Spark rows equal the DuckDB rows (as a multiset unless `ordered`), floats to `places` decimals."""
    got = normalize([tuple(r) for r in spark_df.collect()], places)
    want = normalize(duck_rows, places)
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark {a}\n duck  {b}"


def assert_columns(df, expected):
    """Column names and types equal `expected` (a StructType or a 'name type, ...' string)."""
    if isinstance(expected, str):
        parts = re.split(r",(?![^<(]*[>)])", expected)
        want = [tuple(part.strip().split(" ", 1)) for part in parts]
        got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    else:
        want = [(f.name, f.dataType) for f in expected.fields]
        got = [(f.name, f.dataType) for f in df.schema.fields]
    assert got == want, f"columns {got} != {want}"
