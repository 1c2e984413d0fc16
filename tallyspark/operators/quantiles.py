"""Exact quantiles that do not pull a whole group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a global percentile merges all of them in a single
task.  Here each wanted order statistic is found in three distributed passes:

1. ``percentile_approx`` brackets the wanted rank: the values at ``p - 2/acc``
   and ``p + 2/acc`` enclose it, since the sketch's rank error is below ``1/acc``.
2. Every row meets its group's brackets once (as an array): it adds to the
   counts below the brackets above it and to the histogram of any bracket
   containing it (a thin band, so the histograms are small).
3. A window over each small histogram turns counts into ranks and picks the
   order statistics; brackets that missed their rank are redone over the full range.

Quantiles use linear interpolation between order statistics (position
``p * (n - 1)``), the default of NumPy and pandas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.session import new_work_dir

# Every task sends a sketch that grows with the accuracy, while the share of rows
# inside a bracket (4 / accuracy) shrinks with it.  At Spark's own default both are
# small; results are exact at any value.
DEFAULT_ACCURACY = 10_000
# Brackets (one per group and probability) are collected to the driver only
# below this many rows; above it they stay in staged tables.
MAX_LOCAL_TARGETS = 100_000

_V = "_qv"


def _bracket_targets(base: DataFrame, by: list[str], probs: list[float], accuracy: int) -> DataFrame:
    delta = 2.0 / accuracy
    lo_p = [min(1.0, max(0.0, p - delta)) for p in probs]
    hi_p = [min(1.0, max(0.0, p + delta)) for p in probs]
    summary = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(_V, lo_p + hi_p, accuracy).alias("_ends"))
    exploded = summary.select(
        *by, "_n", "_ends",
        F.posexplode(F.array(*[F.lit(p) for p in probs])).alias("_i", "_p"))
    return (exploded
            .where(F.col("_n") > 0)
            .select(*by, "_n", "_i", "_p",
                    F.element_at("_ends", F.col("_i") + 1).alias("_L"),
                    F.element_at("_ends", F.col("_i") + 1 + len(probs)).alias("_H"))
            .withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
            .withColumn("_k0", F.floor("_pos").cast("long"))
            .withColumn("_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1))
            .withColumn("_frac", F.col("_pos") - F.col("_k0")))


def _pick(base: DataFrame, targets: DataFrame, by: list[str], broadcast: bool) -> DataFrame:
    """Order statistics inside each bracket, joining every row to its group once.

    Each group's brackets travel as one array sorted by their low ends.  A
    row is below exactly the brackets after the first ``m`` of that array,
    where ``m`` counts the lows at or below it, so grouping rows by ``m``
    yields every bracket's count of rows below it.  A row is also emitted for
    each bracket that contains it (brackets are thin, so rarely).  Windows
    then run over the small per-bracket histograms.
    """
    keys = by + ["_i"]
    packed = (targets.groupBy(*by)
              .agg(F.sort_array(F.collect_list(F.struct(
                  F.col("_L").alias("lo"), F.col("_H").alias("hi"), F.col("_i").alias("i")))).alias("_br")))
    packed = F.broadcast(packed) if broadcast else packed
    joined = base.join(packed, on=by, how="inner") if by else base.crossJoin(packed)
    v = F.col(_V)

    lows_at_or_below = F.size(F.filter("_br", lambda b: b["lo"].isNull() | (b["lo"] <= v)))
    rows_by_m = joined.groupBy(*by, lows_at_or_below.alias("_m")).agg(F.count(F.lit(1)).alias("_rows"))
    positions = packed.select(*by, F.posexplode("_br").alias("_pos", "_b")).select(*by, "_pos", F.col("_b.i").alias("_i"))
    paired = rows_by_m.join(positions, on=by, how="inner") if by else rows_by_m.crossJoin(positions)
    below = (paired.where(F.col("_pos") >= F.col("_m"))
                   .groupBy(*by, "_i").agg(F.sum("_rows").alias("_below")))

    containing = F.filter("_br", lambda b: (b["lo"].isNull() | (b["lo"] <= v)) & (b["hi"].isNull() | (v <= b["hi"])))
    hist = (joined.select(*by, v, F.explode(F.transform(containing, lambda b: b["i"])).alias("_i"))
                  .groupBy(*keys, _V).agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys).orderBy(_V).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_c").over(w))

    ranks = targets.select(*keys, "_k0", "_k1")
    below_col = F.coalesce(F.col("_below"), F.lit(0))
    rank = below_col + F.col("_cum")
    return (hist.join(below, keys, "left").join(ranks, keys)
            .groupBy(*keys)
            .agg(F.min(F.when(rank > F.col("_k0"), v)).alias("_v0"),
                 F.min(F.when(rank > F.col("_k1"), v)).alias("_v1"),
                 F.first(below_col).alias("_below"),
                 F.max("_cum").alias("_inside"),
                 F.first("_k0").alias("_k0"),
                 F.first("_k1").alias("_k1")))


def _pick_distributed(base: DataFrame, targets: DataFrame, by: list[str]) -> DataFrame:
    """The targets with their order statistics; brackets that missed their rank are redone over the full range."""

    def picked(targets: DataFrame) -> DataFrame:
        values = _pick(base, targets, by, broadcast=False).drop("_k0", "_k1")
        path = new_work_dir(base.sparkSession, "order-statistics")
        targets.join(values, by + ["_i"], "left").write.parquet(path)
        return base.sparkSession.read.parquet(path)

    path = new_work_dir(base.sparkSession, "quantile-brackets")
    targets.write.parquet(path)
    first = picked(base.sparkSession.read.parquet(path))
    hit = F.coalesce((F.col("_below") <= F.col("_k0")) & (F.col("_below") + F.col("_inside") > F.col("_k1")), F.lit(False))
    whole_range = {c: F.lit(None).cast(first.schema[c].dataType) for c in ("_L", "_H")}
    return first.where(hit).unionByName(picked(first.where(~hit).select(*targets.columns).withColumns(whole_range)))


def order_statistics(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """For each group and probability: ``n``, the two order statistics around
    position ``p * (n - 1)`` and the interpolation weight.

    Columns: ``*by, p, n, v0, v1, frac``.  Groups without values are absent.
    Nulls in ``value`` are ignored.
    """
    by = list(by)
    probs = [float(p) for p in probs]
    spark = df.sparkSession
    base = df.select(*[F.col(b) for b in by], F.col(value).alias(_V)).where(F.col(_V).isNotNull())
    targets = _bracket_targets(base, by, probs, accuracy)
    rows = targets.limit(MAX_LOCAL_TARGETS + 1).collect()
    if len(rows) > MAX_LOCAL_TARGETS:
        out = _pick_distributed(base, targets, by)
        return out.select(*by, F.col("_p").alias("p"), F.col("_n").alias("n"),
                          F.col("_v0").alias("v0"), F.col("_v1").alias("v1"),
                          F.col("_frac").alias("frac"))
    out_schema = T.StructType(
        [targets.schema[b] for b in by]
        + [T.StructField("p", T.DoubleType()), T.StructField("n", T.LongType()),
           T.StructField("v0", base.schema[_V].dataType), T.StructField("v1", base.schema[_V].dataType),
           T.StructField("frac", T.DoubleType())])
    if not rows:
        return spark.createDataFrame([], out_schema)
    local_targets = spark.createDataFrame(rows, targets.schema)
    picked = {tuple(r[k] for k in by + ["_i"]): r
              for r in _pick(base, local_targets, by, broadcast=True).collect()}
    missed = []
    for r in rows:
        key = tuple(r[k] for k in by + ["_i"])
        p = picked.get(key)
        if p is None or p["_below"] > r["_k0"] or p["_below"] + p["_inside"] <= r["_k1"]:
            missed.append(r)
    if missed:
        wide_schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in targets.schema.fields])
        wide = [r.asDict() | {"_L": None, "_H": None} for r in missed]
        redo = spark.createDataFrame([tuple(w[c] for c in targets.columns) for w in wide], wide_schema)
        for r in _pick(base, redo, by, broadcast=True).collect():
            picked[tuple(r[k] for k in by + ["_i"])] = r
    result = []
    for r in rows:
        p = picked[tuple(r[k] for k in by + ["_i"])]
        result.append(tuple(r[b] for b in by) + (r["_p"], r["_n"], p["_v0"], p["_v1"], r["_frac"]))
    return spark.createDataFrame(result, out_schema)


def interpolate(v0: str = "v0", v1: str = "v1", frac: str = "frac", decimal_type: T.DecimalType | None = None):
    """``v0 + (v1 - v0) * frac``, exact in decimals when ``decimal_type`` is given."""
    if decimal_type is None:
        return F.col(v0).cast("double") + (F.col(v1).cast("double") - F.col(v0).cast("double")) * F.col(frac)
    weight = F.col(frac).cast("decimal(20,18)")
    return (F.col(v0) + (F.col(v1) - F.col(v0)) * weight).cast(decimal_type)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    decimal_type: T.DecimalType | None = None,
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Linearly interpolated quantiles per group: columns ``*by, p, n, value``."""
    stats = order_statistics(df, value, probs, by, accuracy)
    return stats.select(*by, "p", "n", interpolate(decimal_type=decimal_type).alias("value"))


def quantile_scalars(df: DataFrame, value: str, probs: Sequence[float],
                     decimal_type: T.DecimalType | None = None) -> list:
    """Global quantiles as Python scalars (one per probability; None when empty)."""
    got = {r["p"]: r["value"] for r in exact_quantiles(df, value, probs, (), decimal_type).collect()}
    return [got.get(float(p)) for p in probs]
