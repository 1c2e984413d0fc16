"""Hypothesis tests and confidence intervals as aggregations.

Each test is one aggregation pass for its sufficient statistics (counts,
means, variances or a contingency table); p-values are evaluated JVM-side
from the regularized beta and gamma functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.stats import chi_square_upper_p, student_t_quantile, student_t_two_sided_p
from tallyspark.operators.aggregates import long_matrix


def welch_t_test(df: DataFrame, value: str, by: str, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Welch's two-sample t-test of ``value`` between groups ``a`` and ``b`` of ``by``."""
    v = F.col(value).cast("double")
    in_a, in_b = F.col(by) == a, F.col(by) == b
    s = df.agg(F.count(F.when(in_a, v)).alias("n_a"), F.count(F.when(in_b, v)).alias("n_b"),
               F.avg(F.when(in_a, v)).alias("mean_a"), F.avg(F.when(in_b, v)).alias("mean_b"),
               F.var_samp(F.when(in_a, v)).alias("_var_a"), F.var_samp(F.when(in_b, v)).alias("_var_b"))
    va, vb = F.col("_var_a") / F.col("n_a"), F.col("_var_b") / F.col("n_b")
    t = (F.col("mean_a") - F.col("mean_b")) / F.sqrt(va + vb)
    dof = F.pow(va + vb, 2) / (F.pow(va, 2) / (F.col("n_a") - 1) + F.pow(vb, 2) / (F.col("n_b") - 1))
    out = s.select("n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("dof"))
    return (out.withColumn("p_value", student_t_two_sided_p("t", "dof"))
               .withColumn("significant", F.col("p_value") < alpha))


def contingency_long(df: DataFrame, a: str, b: str) -> DataFrame:
    """Counts for every pair of occurring ``a`` and ``b`` values (0 for empty cells)."""
    cell = df.where(F.col(a).isNotNull() & F.col(b).isNotNull()).groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    return long_matrix(df.where(F.col(a).isNotNull() & F.col(b).isNotNull()), a, b, cell, "o", 0)


def chi_square_test(df: DataFrame, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Pearson's chi-square test of independence of ``a`` and ``b``.

    Expected counts come from the margins of the contingency table (a table
    of one row per cell, so its windows are small); Yates' correction applies
    when there is one degree of freedom.
    """
    cells = contingency_long(df, a, b)
    whole = Window.partitionBy()
    e = (F.sum("o").over(Window.partitionBy(a)) * F.sum("o").over(Window.partitionBy(b))
         / F.sum("o").over(whole))
    with_e = cells.select(a, b, F.col("o").cast("double").alias("o"), e.cast("double").alias("e"),
                          F.size(F.collect_set(a).over(whole)).alias("_r"),
                          F.size(F.collect_set(b).over(whole)).alias("_c"))
    dof = (F.col("_r") - 1) * (F.col("_c") - 1)
    diff = F.abs(F.col("o") - F.col("e"))
    corrected = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    stat = with_e.select(F.try_divide(F.pow(corrected, 2), F.col("e")).alias("_term"), dof.alias("dof")) \
                 .agg(F.sum("_term").alias("statistic"), F.first("dof").cast("long").alias("dof"))
    return (stat.withColumn("p_value", chi_square_upper_p("statistic", "dof"))
                .withColumn("significant", F.col("p_value") < alpha))


def mean_confidence_interval(df: DataFrame, value: str, level: float = 0.95) -> DataFrame:
    """``mean +/- t * s / sqrt(n)`` with the Student-t quantile for ``level``."""
    s = df.agg(F.count(value).alias("n"), F.try_divide(F.sum(value), F.count(value)).cast("double").alias("mean"),
               F.stddev_samp(F.col(value).cast("double")).alias("_s"))
    row = s.first()
    n, s = row["n"], df.sparkSession.createDataFrame([row], s.schema)
    t = student_t_quantile(df.sparkSession, 0.5 + level / 2.0, n - 1) if n and n > 1 else float("nan")
    half = F.lit(t) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    return s.select("n", "mean", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))
