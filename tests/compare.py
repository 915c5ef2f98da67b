"""Helpers that compare a Spark result with a DuckDB statement over the same
Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("rating_log", "catalog_lines", "rating_lines", "score_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(spark_rows, duck, digits: int = 6, rel_tol: float = 1e-7) -> None:
    """Compare two bags of rows, order ignored, doubles to a tolerance."""
    cols, drows = duck
    srows = [tuple(r) for r in spark_rows]
    assert len(srows) == len(drows), f"row count {len(srows)} != {len(drows)}"
    a = sorted(srows, key=lambda r: _key(tuple(_norm(x, digits - 2) for x in r)))
    b = sorted(drows, key=lambda r: _key(tuple(_norm(x, digits - 2) for x in r)))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb), f"width {len(ra)} != {len(rb)}"
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{ra} != {rb}"
                    continue
                assert math.isclose(float(x), float(y), rel_tol=rel_tol, abs_tol=10 ** -digits), f"{ra} != {rb}"
            else:
                x2 = x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x.tzinfo else x
                assert x2 == y, f"{ra} != {rb} ({cols})"
