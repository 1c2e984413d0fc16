"""Distribution tails for hypothesis tests.

Spark SQL has no Student-t or chi-square function, but every Spark
distribution ships Apache Commons Math; ``reflect`` calls its special
functions on the executors, so p-values stay JVM-side.  The t quantile for a
confidence interval is a single scalar that the driver asks the same library for.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _as_col(c: Column | str | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(float(c))


def student_t_two_sided_p(t: Column | str, dof: Column | str) -> Column:
    """Two-sided tail probability ``P(|T| >= |t|)`` of Student's t with ``dof``.

    Uses ``I_{dof/(dof+t^2)}(dof/2, 1/2)``, the regularized incomplete beta.
    """
    t, dof = _as_col(t).cast("double"), _as_col(dof).cast("double")
    x = dof / (dof + t * t)
    p = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, dof / 2.0, F.lit(0.5)).cast("double")
    return F.when(t.isNull() | dof.isNull() | F.isnan(t) | (dof <= 0), F.lit(None).cast("double")).otherwise(p)


def chi_square_upper_p(statistic: Column | str, dof: Column | str) -> Column:
    """Upper tail ``P(X >= statistic)`` of the chi-square distribution with ``dof``."""
    x, k = _as_col(statistic).cast("double"), _as_col(dof).cast("double")
    p = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), k / 2.0, x / 2.0).cast("double")
    return F.when(x.isNull() | k.isNull() | (k <= 0), F.lit(None).cast("double")).otherwise(p)


def student_t_quantile(spark: SparkSession, prob: float, dof: float) -> float:
    """Quantile of Student's t, from the Commons Math library that Spark ships.

    Above a million degrees of freedom its digits run out; there the normal
    quantile with the first correction term is exact to double precision.
    """
    if dof <= 0 or not 0.0 < prob < 1.0:
        return float("nan")
    distribution = spark._jvm.org.apache.commons.math3.distribution
    if dof <= 1e6:
        return distribution.TDistribution(float(dof)).inverseCumulativeProbability(prob)
    z = distribution.NormalDistribution().inverseCumulativeProbability(prob)
    return z + (z ** 3 + z) / (4 * dof)
