"""Helpers shared by the tests: the SQL cross-check and row normalisation."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["card_txns", "job_log", "schema_specs", "value_pools"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the stored tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(norm(x) for x in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str, ordered: bool = False) -> int:
    """Assert that a Spark result equals the SQL result (as a multiset unless ``ordered``)."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"{sum(missing.values())} missing e.g. {list(missing)[:3]}; "
            f"{sum(extra.values())} extra e.g. {list(extra)[:3]}"
        )
    return len(got)
