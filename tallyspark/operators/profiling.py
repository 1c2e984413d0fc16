"""Summary statistics of numeric columns: describe, moments and correlations.

Measures are stacked into one long ``(measure, value)`` column so that one
set of distributed passes serves every measure; exact quantiles come from
:mod:`tallyspark.operators.quantiles`, which never gathers a whole measure
into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.quantiles import interpolate, order_statistics


def stack_measures(df: DataFrame, measures: Sequence[str], name: str = "measure") -> DataFrame:
    """Long form ``(measure, value double)`` of the named numeric columns."""
    entries = [F.struct(F.lit(m).alias(name), F.col(m).cast("double").alias("value")) for m in measures]
    return df.select(F.inline(F.array(*entries)))


def describe(df: DataFrame, measures: Sequence[str], name: str = "measure") -> DataFrame:
    """count, mean, sample std, min, q25, median, q75 and max per measure (doubles).

    Means are exact decimal means for decimal columns, then converted.
    """
    long = stack_measures(df, measures, name)
    exact_means = df.agg(*[F.try_divide(F.sum(m), F.count(m)).cast("double").alias(f"_mean{i}")
                           for i, m in enumerate(measures)])
    mean_rows = exact_means.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias(name), F.col(f"_mean{i}").alias("mean")) for i, m in enumerate(measures)])))
    basic = long.groupBy(name).agg(
        F.count("value").alias("count"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = order_statistics(long, "value", [0.25, 0.5, 0.75], by=[name])
    qv = q.select(name, "p", interpolate().alias("q")).groupBy(name).agg(
        *[F.max(F.when(F.col("p") == p, F.col("q"))).alias(a)
          for p, a in ((0.25, "q25"), (0.5, "median"), (0.75, "q75"))])
    all_measures = df.sparkSession.createDataFrame([(m, i) for i, m in enumerate(measures)], f"{name} string, _pos int")
    return (all_measures.join(basic, name, "left").join(F.broadcast(mean_rows), name, "left")
            .join(qv, name, "left")
            .select(name, F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                    "q25", "median", "q75", "max", "_pos")
            .orderBy("_pos").drop("_pos"))


def moments(df: DataFrame, measures: Sequence[str], name: str = "measure") -> DataFrame:
    """Mean, median, sample std and adjusted skewness per measure.

    Skewness is ``g1 * sqrt(n(n-1)) / (n-2)`` with ``g1`` from population
    moments; null below three values or for a constant measure.
    """
    long = stack_measures(df, measures, name)
    exact_means = df.agg(*[F.try_divide(F.sum(m), F.count(m)).cast("double").alias(f"_mean{i}")
                           for i, m in enumerate(measures)])
    mean_rows = exact_means.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias(name), F.col(f"_mean{i}").alias("mean")) for i, m in enumerate(measures)])))
    n = F.count("value")
    basic = long.groupBy(name).agg(
        n.alias("_n"), F.stddev_samp("value").alias("std"), F.stddev_pop("value").alias("_sp"),
        F.skewness("value").alias("_g1"))
    adjusted = F.when((F.col("_n") >= 3) & (F.col("_sp") > 0),
                      F.col("_g1") * F.sqrt(F.col("_n") * (F.col("_n") - 1)) / (F.col("_n") - 2))
    med = order_statistics(long, "value", [0.5], by=[name]).select(name, interpolate().alias("median"))
    all_measures = df.sparkSession.createDataFrame([(m, i) for i, m in enumerate(measures)], f"{name} string, _pos int")
    return (all_measures.join(basic, name, "left").join(F.broadcast(mean_rows), name, "left")
            .join(med, name, "left")
            .select(name, "mean", "median", "std", adjusted.alias("skew"), "_pos")
            .orderBy("_pos").drop("_pos"))


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included), over rows where both are present.

    A deviation depends on the other column of its pair only where that one has
    nulls, so these are counted first.  Without nulls one deviation per column
    serves all its pairs, and the aggregation stays small enough to be compiled.
    A constant column gives null rather than a division error.
    """
    nulls = df.agg(*[F.count_if(F.col(m).isNull()).alias(f"_{i}") for i, m in enumerate(measures)]).first()

    def beside(i: int, j: int):
        x = F.col(measures[i]).cast("double")
        return F.when(F.col(measures[j]).isNotNull(), x) if nulls[j] and i != j else x

    aggs = []
    pairs = []
    for i in range(len(measures)):
        for j in range(i, len(measures)):
            key = f"_{i}_{j}"
            aggs.append(F.stddev_samp(beside(i, j)).alias(f"sa{key}"))
            if i != j:
                aggs += [F.stddev_samp(beside(j, i)).alias(f"sb{key}"),
                         F.covar_samp(beside(i, j), beside(j, i)).alias(f"c{key}")]
            pairs.append((i, j, key))
    stats = df.agg(*aggs)
    entries = []
    for i, j, key in pairs:
        if i == j:
            r = F.when(F.col(f"sa{key}") > 0, F.lit(1.0))
        else:
            r = F.try_divide(F.col(f"c{key}"), F.col(f"sa{key}") * F.col(f"sb{key}"))
            r = F.when((F.col(f"sa{key}") > 0) & (F.col(f"sb{key}") > 0), r)
        entries.append(F.struct(F.lit(measures[i]).alias("col_a"), F.lit(measures[j]).alias("col_b"), r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(measures[j]).alias("col_a"), F.lit(measures[i]).alias("col_b"), r.alias("r")))
    return stats.select(F.inline(F.array(*entries)))
