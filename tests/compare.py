"""Helpers to compare Spark results with DuckDB reference SQL.

Both sides go through Arrow, which keeps NULL and NaN apart.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("vm_raw_telemetry", "telemetry_messages", "cpu_trace_lines")


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            pattern = f"{path}/*.parquet" if path.is_dir() else str(path)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')")
    table = con.sql(sql).arrow()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    table = df.toArrow()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def _cell(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else \
            value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float)
                 else (2, str(v)) for v in row)


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False,
                     rel: float = 1e-9) -> None:
    """Multiset (or ordered) equality with a relative tolerance on floats."""
    exp_cols, expected = duck_rows(sql, tables_dir)
    got_cols, got = spark_rows(spark_df)
    assert got_cols == exp_cols, (got_cols, exp_cols)
    a = [tuple(_cell(v) for v in r) for r in got]
    b = [tuple(_cell(v) for v in r) for r in expected]
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=1e-9), (ra, rb)
            else:
                assert va == vb, (ra, rb)
