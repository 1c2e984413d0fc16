"""Date parsing and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; anything else (or an impossible day) is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, "yyyy-MM-dd"))


def order_month(date_col: Column | str) -> Column:
    """``yyyy-MM`` label of a date; null for a null date."""
    return F.date_format(date_col, "yyyy-MM")


def order_year(date_col: Column | str) -> Column:
    return F.year(date_col).cast("int")


def weekday_name(date_col: Column | str) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(date_col, "EEEE")


def month_start(month_label: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month label."""
    c = F.col(month_label) if isinstance(month_label, str) else month_label
    return F.to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd")


def following_month_starts(last_month: Column | str, horizon: int) -> Column:
    """Array of the ``horizon`` month starts after ``last_month`` (a date)."""
    c = F.col(last_month) if isinstance(last_month, str) else last_month
    return F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda i: F.add_months(F.trunc(c, "month"), i))
