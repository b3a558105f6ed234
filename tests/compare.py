"""Row-multiset comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

FEEDS = ("liquor_csv", "label_tsv", "enriched_tsv")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _exact_part(v):
    """The value with every float replaced by a marker, for matching rows."""
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(_exact_part(x) for x in v)
    return v


def _floats(v) -> list[float]:
    if isinstance(v, float):
        return [v]
    if isinstance(v, tuple):
        return [f for x in v for f in _floats(x)]
    return []


def _sort_key(row):
    return repr(_exact_part(row)), _floats(row)


def same_rows(got: Counter, expected: Counter, rel: float = 1e-9) -> tuple[list, list]:
    """Rows only in ``expected`` and rows only in ``got``; floats match within ``rel``."""
    missing = expected - got
    extra = got - expected
    a = sorted(missing.elements(), key=_sort_key)
    b = sorted(extra.elements(), key=_sort_key)
    if len(a) == len(b) and all(
        _exact_part(x) == _exact_part(y)
        and all(math.isclose(p, q, rel_tol=rel, abs_tol=1e-12) for p, q in zip(_floats(x), _floats(y)))
        for x, y in zip(a, b)
    ):
        return [], []
    return a, b


def spark_rows(df: DataFrame) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    con.close()
    return cols, rows


def assert_same(df: DataFrame, sql: str, folder: str) -> None:
    cols, expected = duckdb_rows(sql, folder)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    missing, extra = same_rows(got, expected)
    assert not missing and not extra, (
        f"{len(missing)} rows missing, {len(extra)} unexpected; "
        f"missing e.g. {missing[:3]}, unexpected e.g. {extra[:3]}"
    )
