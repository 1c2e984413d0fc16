"""Cleaning of the raw order export into the clean sales table.

The recipe, in order: normalise category text and parse dates; drop rows
equal in every column; fill city, ship mode, unit price, discount and rating;
flag rated rows; cap net sales at the IQR fences; add calendar columns.  The
order matters: modes, medians and quartiles are taken after deduplication,
and rows that become equal through filling both stay.

Statistics (the mode, the category medians, the quartiles) are small and
are computed with distributed aggregates; only their values reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.dates import order_month, order_year, parse_iso_date, weekday_name
from tallyspark.functions.text import normalize_label
from tallyspark.operators.copies import drop_exact_duplicates
from tallyspark.operators.joins import BROADCAST_ROW_LIMIT, bounded_row_count, join_small
from tallyspark.operators.quantiles import exact_quantiles, quantile_scalars
from tallyspark.schema import CAPPED_MONEY, CLEAN_COLUMNS, FILLED_PRICE


# --- row-level steps ------------------------------------------------------

def normalize_orders(raw: DataFrame, category: str = "category", date: str = "order_date") -> DataFrame:
    """Strip and title-case the category; parse the order date strictly (bad text -> null)."""
    return raw.withColumns({category: normalize_label(category), date: parse_iso_date(date)})


def normalize_orders_by_lookup(raw: DataFrame, category: str = "category", date: str = "order_date") -> DataFrame:
    """The same result as :func:`normalize_orders`, computing each rule once per distinct text.

    Category spellings and date texts repeat across millions of rows, so the
    text rules run over their distinct values only, and the (size-checked,
    broadcast) lookups are joined back with ``<=>`` so null texts map too.
    """
    cats = raw.select(F.col(category).alias("_raw_cat")).distinct().withColumn("_cat", normalize_label("_raw_cat"))
    dates = raw.select(F.col(date).alias("_raw_date")).distinct().withColumn("_date", parse_iso_date("_raw_date"))
    out = raw
    for table, key, value, col in ((cats, "_raw_cat", "_cat", category), (dates, "_raw_date", "_date", date)):
        small = bounded_row_count(table, BROADCAST_ROW_LIMIT) <= BROADCAST_ROW_LIMIT
        joined = F.broadcast(table) if small else table
        out = out.join(joined, out[col].eqNullSafe(joined[key]), "left").drop(key)
        out = out.withColumn(col, F.col(value)).drop(value)
    return out.select(*raw.columns)


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace nulls of each named column with a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def presence_flag(col: str) -> Column:
    """1 when the value is present, else 0."""
    return F.col(col).isNotNull().cast("int")


def clip(col: Column | str, lower, upper, out_type=CAPPED_MONEY) -> Column:
    """Clip into ``[lower, upper]``; a null stays null."""
    c = (F.col(col) if isinstance(col, str) else col).cast(out_type)
    lo, hi = F.lit(lower).cast(out_type), F.lit(upper).cast(out_type)
    return F.when(c < lo, lo).when(c > hi, hi).otherwise(c)


def calendar_columns(df: DataFrame, date: str = "order_date") -> DataFrame:
    """Add ``order_month`` (yyyy-MM), ``order_year`` and ``order_weekday``; null for null dates."""
    return df.withColumns({
        "order_month": order_month(date),
        "order_year": order_year(date),
        "order_weekday": weekday_name(date),
    })


# --- statistics ------------------------------------------------------------

def most_common_value(df: DataFrame, col: str) -> tuple[object, int, int]:
    """The non-null value with the most rows (smallest on ties), its count and the null count.

    One pass: value counts are aggregated, then reduced to one row.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.when(F.col(col).isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col(col).alias("v"))))
    row = counts.agg(best.alias("best"), F.sum(F.when(F.col(col).isNull(), F.col("_n"))).alias("missing")).first()
    top = row["best"]
    return (top["v"] if top else None, -top["neg"] if top else 0, row["missing"] or 0)


def group_medians(df: DataFrame, value: str, by: str, out_type=FILLED_PRICE) -> DataFrame:
    """Per group: non-null count, null count and exact median of ``value``.

    Columns: ``by, prices, missing, median_price``; the median is null for a
    group without values.
    """
    counts = df.groupBy(by).agg(F.count(value).alias("prices"),
                                F.count_if(F.col(value).isNull()).alias("missing"))
    medians = exact_quantiles(df, value, [0.5], by=[by], decimal_type=out_type)
    return (counts.join(medians.select(by, F.col("value").alias("median_price")), by, "left")
            .select(by, "prices", "missing", "median_price"))


@dataclass(frozen=True)
class IqrBounds:
    q1: Decimal | None
    q3: Decimal | None
    iqr: Decimal | None
    lower: Decimal | None
    upper: Decimal | None


def iqr_bounds(df: DataFrame, col: str, k: float = 1.5) -> IqrBounds:
    """Exact quartiles (linear interpolation) and the fences ``q1 - k*iqr``, ``q3 + k*iqr``."""
    q1, q3 = quantile_scalars(df, col, [0.25, 0.75], decimal_type=CAPPED_MONEY)
    if q1 is None:
        return IqrBounds(None, None, None, None, None)
    kk = Decimal(str(k))
    iqr = q3 - q1
    return IqrBounds(q1, q3, iqr, q1 - kk * iqr, q3 + kk * iqr)


def outside_fences(col: str, bounds: IqrBounds) -> Column:
    """True when the value is strictly outside the fences."""
    lo, hi = F.lit(bounds.lower).cast(CAPPED_MONEY), F.lit(bounds.upper).cast(CAPPED_MONEY)
    return (F.col(col) < lo) | (F.col(col) > hi)


# --- the whole recipe ------------------------------------------------------

@dataclass(frozen=True)
class CleaningStats:
    ship_mode_fill: str | None
    bounds: IqrBounds


def cleaning_statistics(deduped: DataFrame, k: float = 1.5) -> tuple[CleaningStats, DataFrame]:
    """The fill values and fences of the cleaning, taken from deduplicated rows.

    Returns the scalar statistics and the small per-category median table.
    """
    mode, _, _ = most_common_value(deduped, "ship_mode")
    medians = group_medians(deduped, "unit_price", "category")
    rows = medians.limit(BROADCAST_ROW_LIMIT + 1).collect()
    if len(rows) <= BROADCAST_ROW_LIMIT:
        medians = deduped.sparkSession.createDataFrame(rows, medians.schema)
    return CleaningStats(mode, iqr_bounds(deduped, "net_sales", k)), medians


def fill_and_derive(deduped: DataFrame, stats: CleaningStats, medians: DataFrame) -> DataFrame:
    """Apply the fills, the rating flag, the cap and the calendar columns."""
    med = medians.select("category", F.col("median_price").alias("_median_price"))
    df = join_small(deduped, med, "category", "left")
    df = df.withColumns({
        "city": F.coalesce(F.col("city"), F.lit("Unknown")),
        "ship_mode": F.coalesce(F.col("ship_mode"), F.lit(stats.ship_mode_fill).cast("string")),
        "unit_price": F.coalesce(F.col("unit_price").cast(FILLED_PRICE), F.col("_median_price")),
        "discount_percent": F.coalesce(F.col("discount_percent"), F.lit(0).cast("decimal(5,2)")),
        "has_rating": presence_flag("customer_rating"),
    })
    df = df.withColumns({
        "customer_rating": F.coalesce(F.col("customer_rating"), F.lit(0.0)),
        "net_sales_capped": clip("net_sales", stats.bounds.lower, stats.bounds.upper),
    })
    return calendar_columns(df).select(*CLEAN_COLUMNS)


def clean_sales(raw: DataFrame, k: float = 1.5) -> tuple[DataFrame, CleaningStats]:
    """The full cleaning recipe as one lazy plan (statistics are computed eagerly).

    Jobs that run at scale should stage the deduplicated rows first (see
    :func:`tallyspark.plans.clean_table.clean_orders_table`) so the
    deduplication shuffle runs once rather than once per statistic.
    """
    deduped = drop_exact_duplicates(normalize_orders(raw))
    stats, medians = cleaning_statistics(deduped, k)
    return fill_and_derive(deduped, stats, medians), stats
