"""The numbers behind distribution charts: histograms, kernel density, box and
letter-value summaries, and approximate quantiles and distinct counts."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.quantiles import interpolate, order_statistics, quantile_scalars

#: Box plots compare values with their fences exactly: capped values lie on them.
FENCES = T.DecimalType(24, 7)


def equal_width_histogram(df: DataFrame, col: str, bins: int = 40, scale: int = 5) -> DataFrame:
    """``bins`` equal-width bins from min to max; the last bin also holds the max.

    When min equals max the range is widened by 0.5 on each side.  Values
    are decimals with ``scale`` places, so bin numbers are computed in exact
    integer arithmetic (no value lands in a neighbouring bin by rounding).
    Every bin is present, empty ones with 0 rows.
    """
    unit = 10 ** scale
    stats = df.agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    lo = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - F.lit(0.5)).otherwise(F.col("_lo"))
    hi = F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + F.lit(0.5)).otherwise(F.col("_hi"))
    bounds = stats.select(lo.cast("decimal(38,10)").alias("lo"), hi.cast("decimal(38,10)").alias("hi"))
    scaled_off = ((F.col(col) - F.col("lo")) * unit).cast("long")
    scaled_span = ((F.col("hi") - F.col("lo")) * unit).cast("long")
    idx = F.expr(f"CAST(div(_off * {bins}, _span) AS INT)")
    counts = (df.where(F.col(col).isNotNull()).crossJoin(F.broadcast(bounds))
                .select(scaled_off.alias("_off"), scaled_span.alias("_span"))
                .select(F.least(F.lit(bins - 1), idx).alias("bin"))
                .groupBy("bin").agg(F.count(F.lit(1)).alias("rows")))
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(bounds))
    lo_d, hi_d = F.col("lo").cast("decimal(20,5)"), F.col("hi").cast("decimal(20,5)")

    def edge(i):
        return (lo_d + i * (hi_d - lo_d) / F.lit(bins)).cast("double")

    return (grid.join(counts, "bin", "left")
                .select("bin", edge(F.col("bin")).alias("bin_start"), edge(F.col("bin") + 1).alias("bin_end"),
                        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
                .where(F.col("bin_start").isNotNull())
                .orderBy("bin"))


def edge_histogram(df: DataFrame, col: str, edges: list[int]) -> DataFrame:
    """Counts in ``[e_i, e_{i+1})`` with the last bin closed; values outside are dropped."""
    spark = df.sparkSession
    pairs = list(zip(edges[:-1], edges[1:]))
    v = F.col(col)
    bucket = None
    for i, (a, b) in enumerate(pairs):
        inside = (v >= a) & ((v <= b) if i == len(pairs) - 1 else (v < b))
        bucket = F.when(inside, F.lit(a)) if bucket is None else bucket.when(inside, F.lit(a))
    counts = (df.select(bucket.alias("bin_start")).where(F.col("bin_start").isNotNull())
                .groupBy("bin_start").agg(F.count(F.lit(1)).alias("rows")))
    bins = spark.createDataFrame(pairs, "bin_start long, bin_end long")
    return (bins.join(counts, "bin_start", "left")
                .select("bin_start", "bin_end", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
                .orderBy("bin_start"))


def gaussian_kde(df: DataFrame, col: str, grid: int = 200, hist_bins: int = 40, cut: float = 0.0,
                 bin_width: float | None = None) -> DataFrame:
    """Gaussian kernel density on ``grid`` points from min to max (Scott's bandwidth).

    ``h = s * n^(-1/5)`` with ``s`` the sample standard deviation.  Values are
    first counted per distinct value (ties and repeated amounts collapse),
    then each distinct value contributes to every grid point through a
    generated index — no join; the partial aggregation leaves one row per
    grid point and task.  ``scaled`` overlays a ``hist_bins`` histogram.
    ``cut`` extends the grid by ``cut * h`` beyond the data on each side.

    The work is (distinct values) x ``grid``.  For very large inputs with
    many distinct values, ``bin_width`` rounds values to that width first
    (each value moves by at most half a bin), bounding the distinct count by
    the value range over the width; by default every value is used exactly.
    """
    stats = df.agg(F.count(col).alias("n"), F.stddev_samp(F.col(col).cast("double")).alias("s"),
                   F.min(col).cast("double").alias("lo"), F.max(col).cast("double").alias("hi")).first()
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    spark = df.sparkSession
    schema = "grid_index int, x double, density double, scaled double"
    if not n:
        return spark.createDataFrame([], schema)
    h = (s or 0.0) * n ** (-0.2) if s is not None else 0.0
    g_lo, g_hi = lo - cut * h, hi + cut * h
    step = (g_hi - g_lo) / (grid - 1) if grid > 1 else 0.0
    xi = F.col(col).cast("double")
    if bin_width:
        xi = F.round(xi / F.lit(float(bin_width))) * F.lit(float(bin_width))
    values = df.where(F.col(col).isNotNull()).groupBy(xi.alias("xi")).count()
    x = F.lit(g_lo) + F.col("grid_index") * F.lit(step)
    if h > 0:
        contrib = F.col("count") * F.exp(-F.pow(x - F.col("xi"), 2) / F.lit(2 * h * h))
        dens = (values.select("xi", "count", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_index"))
                      .groupBy("grid_index").agg(F.sum(contrib).alias("_sum")))
        density = F.col("_sum") / F.lit(n * h * math.sqrt(2 * math.pi))
    else:
        dens = spark.range(grid).select(F.col("id").cast("int").alias("grid_index"))
        density = F.lit(None).cast("double")
    return (dens.select(F.col("grid_index").cast("int").alias("grid_index"), x.alias("x"), density.alias("density"))
                .withColumn("scaled", F.col("density") * F.lit(n * (hi - lo) / hist_bins))
                .orderBy("grid_index"))


def box_stats(df: DataFrame, col: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, IQR, whiskers at the furthest values inside the fences, outlier count."""
    spark = df.sparkSession
    schema = ("q1 double, median double, q3 double, iqr double, whisker_low double, "
              "whisker_high double, outliers bigint")
    q1, med, q3 = quantile_scalars(df.withColumn(col, F.col(col).cast(FENCES)), col, [0.25, 0.5, 0.75], FENCES)
    if q1 is None:
        return spark.createDataFrame([(None,) * 6 + (0,)], schema)
    iqr, reach = q3 - q1, Decimal(str(whis)) * (q3 - q1)
    v = F.col(col).cast(FENCES)
    whiskers = df.agg(F.min(F.when(v >= F.lit(q1 - reach), v)).alias("wl"),
                      F.max(F.when(v <= F.lit(q3 + reach), v)).alias("wh")).first()
    wl, wh = whiskers["wl"], whiskers["wh"]
    outside = df.agg(F.count_if((v < wl) | (v > wh)).cast("long").alias("outliers"))
    return outside.select(F.lit(float(q1)).alias("q1"), F.lit(float(med)).alias("median"),
                          F.lit(float(q3)).alias("q3"), F.lit(float(iqr)).alias("iqr"), F.lit(wl).cast("double").alias("whisker_low"),
                          F.lit(wh).cast("double").alias("whisker_high"), "outliers")


def letter_values(df: DataFrame, col: str, by: str) -> DataFrame:
    """Letter-value quantiles per group: depth 1 is the median; depth j >= 2 holds
    the quantiles at ``2^-j`` and ``1 - 2^-j``, for ``j <= k + 1`` with
    ``k = max(1, floor(log2 n) - 3)``."""
    counts = {r[by]: r["n"] for r in df.where(F.col(col).isNotNull()).groupBy(by)
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    spark = df.sparkSession
    schema = f"{by} string, depth int, lower double, upper double"
    if not counts:
        return spark.createDataFrame([], schema)
    depth_of = {g: max(1, n.bit_length() - 1 - 3) + 1 for g, n in counts.items()}
    deepest = max(depth_of.values())
    probs = [0.5] + [p for j in range(2, deepest + 1) for p in (2.0 ** -j, 1 - 2.0 ** -j)]
    probs = sorted(set(probs))
    q = order_statistics(df, col, probs, by=[by]).select(by, "p", interpolate().alias("q"))
    wanted = [(g, 1, 0.5, 0.5) for g in counts] + [
        (g, j, 2.0 ** -j, 1 - 2.0 ** -j) for g, d in depth_of.items() for j in range(2, d + 1)]
    plan = spark.createDataFrame(wanted, f"{by} string, depth int, p_lo double, p_hi double")
    lo = q.select(by, F.col("p").alias("p_lo"), F.col("q").alias("lower"))
    hi = q.select(by, F.col("p").alias("p_hi"), F.col("q").alias("upper"))
    return (plan.join(lo, [by, "p_lo"], "left").join(hi, [by, "p_hi"], "left")
                .select(by, "depth", "lower", "upper").orderBy(by, "depth"))


def approx_quantiles(df: DataFrame, col: str, probs: list[float], relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles with rank error at most ``relative_error * n`` (one pass, small sketch)."""
    accuracy = int(math.ceil(1.0 / relative_error))
    got = df.agg(F.percentile_approx(col, probs, accuracy).alias("value"))
    p_arr = F.array(*[F.lit(float(p)) for p in probs]).alias("p")
    return got.select(F.inline(F.arrays_zip(p_arr, F.col("value")))).orderBy("p")


def approx_distinct_by(df: DataFrame, key: str, col: str, rsd: float = 0.01) -> DataFrame:
    """Per ``key``: HyperLogLog++ estimate of distinct ``col`` values and the exact row count."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.approx_count_distinct(col, rsd).alias("customers"), F.count(F.lit(1)).alias("exact_rows"))
              .orderBy(key))
