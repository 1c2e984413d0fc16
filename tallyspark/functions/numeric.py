"""Exact money arithmetic and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schema import MONEY_SUM


def money_sum(col: Column | str) -> Column:
    """Exact decimal sum of a money column, as decimal(22,2)."""
    return F.sum(col).cast(MONEY_SUM)


def exact_mean(col: Column | str) -> Column:
    """Mean as an exact decimal quotient ``sum / count`` (null over no values).

    Spark keeps 18 or more places in the quotient, so rounding it afterwards
    matches rounding the true mean.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c), F.count(c))


def rounded_mean(col: Column | str, places: int = 2) -> Column:
    """Mean rounded half up (away from zero on ties) to ``places``, as a double."""
    return F.round(exact_mean(col), places).cast("double")


def round_half_up(col: Column | str, places: int) -> Column:
    """Round half up; exact for decimal input, on the decimal expansion for doubles."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, places)


def order_financials(price: Column | str, quantity: Column | str, discount_pct: Column | str,
                     margin: Column | str) -> dict[str, Column]:
    """Order amounts from price, quantity, discount percent and margin, each rounded to 2 places:
    ``gross = price * qty``, ``discount = gross * pct / 100``, ``net = gross - discount``,
    ``profit = net * margin``."""
    col = (lambda c: F.col(c) if isinstance(c, str) else c)
    gross = F.round(col(price) * col(quantity), 2)
    discount = F.round(gross * col(discount_pct) / 100, 2)
    net = gross - discount
    profit = F.round(net * col(margin), 2)
    return {"gross_sales": gross, "discount_amount": discount, "net_sales": net, "profit": profit}
