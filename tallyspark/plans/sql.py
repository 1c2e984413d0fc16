"""Helpers for the DuckDB reference SQL that the tests compare queries with.

Each query module keeps its reference SQL as top-level constants next to the
query code.  The statements run over views named after the tables
(``order_export``, ``shopper_profile``, ...) and most start from the clean
sales table defined in ``clean_sales.sql``.
"""

from __future__ import annotations

from pathlib import Path

CLEAN_SALES_CTE = (Path(__file__).with_name("clean_sales.sql")).read_text()


def over_clean(statement: str) -> str:
    """A statement appended to the clean-sales expressions.

    ``statement`` is either a SELECT or further ``, name AS (...)`` expressions
    followed by a SELECT.
    """
    return CLEAN_SALES_CTE + "\n" + statement


def half_up_mean(expr: str, places: int = 2) -> str:
    """Exact mean of a two-place decimal expression, rounded half away from zero."""
    scaled = f"CAST(sum({expr}) * 100 AS HUGEINT)"
    n = f"count({expr})"
    unit = 10 ** (places - 2) if places >= 2 else None
    if unit is None:
        raise ValueError("places must be >= 2")
    return (f"CAST(sign({scaled}) * ((2 * abs({scaled}) * {unit} + {n}) // (2 * {n})) AS DOUBLE)"
            f" / {10 ** places}")


def half_up_ratio(num: str, den: str, places: int) -> str:
    """``num / den`` for non-negative integers, rounded half up to ``places``."""
    scale = 10 ** places
    return f"CAST((2 * CAST({num} AS HUGEINT) * {scale} + {den}) // (2 * {den}) AS DOUBLE) / {scale}"
