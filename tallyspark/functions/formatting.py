"""Display labels for money and counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

RUPEE = "₹"


def _indian_grouping(digits: Column) -> Column:
    """Group a string of digits the Indian way: last three, then pairs (1,00,000)."""
    n = F.length(digits)
    head = F.substring(digits, F.lit(1), n - 3)
    tail = F.substring(digits, n - 2, F.lit(3))
    grouped_head = F.regexp_replace(head, r"(\d)(?=(\d{2})+$)", "$1,")
    return F.when(n <= 3, digits).otherwise(F.concat(grouped_head, F.lit(","), tail))


def format_inr(amount: Column | str) -> Column:
    """Compact rupee label: crores (``Cr``) from 1e7, lakhs (``L``) from 1e5,
    otherwise whole rupees with Indian digit grouping.  A minus sign follows ``₹``.

    ``99999`` -> ``₹99,999``; ``100000`` -> ``₹1.00L``; ``-25000000`` -> ``₹-2.50Cr``.
    """
    a = (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(24,2)")
    mag = F.abs(a)
    # Multiplying by exact decimal powers of ten keeps every digit, so the
    # two-place rounding below is exact.
    crores = F.round(a * F.lit(Decimal("0.0000001")), 2).cast("decimal(24,2)").cast("string")
    lakhs = F.round(a * F.lit(Decimal("0.00001")), 2).cast("decimal(24,2)").cast("string")
    whole = F.round(a, 0).cast("decimal(24,0)")
    digits = F.abs(whole).cast("string")
    sign = F.when(whole < 0, F.lit("-")).otherwise(F.lit(""))
    rupees = F.concat(sign, _indian_grouping(digits))
    return F.concat(
        F.lit(RUPEE),
        F.when(mag >= 10_000_000, F.concat(crores, F.lit("Cr")))
         .when(mag >= 100_000, F.concat(lakhs, F.lit("L")))
         .otherwise(rupees))


def format_rupees_thousands(amount: Column | str) -> Column:
    """``₹`` and the amount in whole rupees (half to even) with a comma every three digits."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.concat(F.lit(RUPEE), F.format_number(a, 0))


def format_count(count: Column | str) -> Column:
    """A count with a comma every three digits."""
    c = F.col(count) if isinstance(count, str) else count
    return F.format_number(c, 0)
