"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import os

from chapterlens.tables import TABLES


def register_views(con, data_dir: str) -> None:
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return decimal.Decimal(value).normalize()
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        return _norm(value.asDict())
    if isinstance(value, dict):
        return tuple((_norm(k), _norm(v)) for k, v in sorted(value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    return value


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    rel = con.sql(sql)
    return [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first differing row:\n spark {x}\n oracle {y}"


def assert_matches_sql(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows, column by column."""
    assert_same_rows(spark_rows(df), duck_rows(con, sql))
