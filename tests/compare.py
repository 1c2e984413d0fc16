"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("order_export", "shopper_profile", "product_catalog", "city_region")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(x):
    if x is None or isinstance(x, bool):
        return x
    if isinstance(x, Decimal):
        return ("d", x.normalize())
    if isinstance(x, float):
        return "nan" if math.isnan(x) else x
    if isinstance(x, int):
        return ("d", Decimal(x).normalize())
    if isinstance(x, (list, tuple)):
        return tuple(_norm(v) for v in x)
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None)
    return x


def _coarse(x):
    """Sort key that ignores the last digits of floats."""
    if isinstance(x, float):
        return ("f", float(f"{x:.7g}"))
    if isinstance(x, tuple) and x and x[0] != "d":
        return tuple(_coarse(v) for v in x)
    return ("v", repr(x))


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple) and a and a[0] != "d":
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], places: int = 9,
                     ordered: bool = False) -> None:
    """Equal as multisets (or lists); floats agree to a relative ``10**-places``."""
    rel = 10.0 ** -places
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"{len(a)} spark rows vs {len(b)} reference rows"
    if not ordered and sorted(map(repr, a)) == sorted(map(repr, b)):
        return
    if not ordered:
        a = sorted(a, key=lambda r: tuple(map(_coarse, r)))
        b = sorted(b, key=lambda r: tuple(map(_coarse, r)))
    bad = [(x, y) for x, y in zip(a, b) if not (len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)))]
    assert not bad, f"{len(bad)} of {len(a)} rows differ; first: spark {bad[0][0]} vs reference {bad[0][1]}"


def check_query(spark, query, sql: str, source_dir: str, places: int = 9, ordered: bool = False):
    df = query(spark, source_dir)
    got = rows_of(df)
    con = duck(source_dir)
    ref = con.execute(sql).fetchall()
    assert_same_rows(got, ref, places, ordered)
    return df, got
