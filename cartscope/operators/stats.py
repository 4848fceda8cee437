"""Significance tests computed from aggregates.

Spark reduces the rows to moments (t-test) or cell counts (chi-square); the
statistic and its p-value are then column expressions over those few rows.
p-values call the regularized Beta and Gamma functions of the Apache Commons
Math library that ships with Spark, through ``try_reflect``, so no Python code
runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t: I_{df/(df+t^2)}(df/2, 1/2)."""
    x = df / (df + t * t)
    call = F.try_reflect(F.lit(_BETA), F.lit("regularizedBeta"), x.cast("double"), (df / 2).cast("double"), F.lit(0.5))
    return F.when(t.isNotNull() & df.isNotNull(), call.cast("double"))


def chi2_upper_p(chi2: Column, df: Column) -> Column:
    """Upper-tail p-value of the chi-square distribution: Q(df/2, chi2/2)."""
    call = F.try_reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), (df / 2).cast("double"), (chi2 / 2).cast("double"))
    return F.when(chi2.isNotNull() & (df > 0), call.cast("double"))


def group_moments(df: DataFrame, value: str, is_a: Column, is_b: Column) -> DataFrame:
    """One row with count, mean and sample variance of ``value`` in groups a and b."""
    x = F.col(value).cast("double")
    return df.agg(
        F.count(F.when(is_a, x)).alias("n_a"),
        F.count(F.when(is_b, x)).alias("n_b"),
        F.avg(F.when(is_a, x)).alias("mean_a"),
        F.avg(F.when(is_b, x)).alias("mean_b"),
        F.var_samp(F.when(is_a, x)).alias("var_a"),
        F.var_samp(F.when(is_b, x)).alias("var_b"),
    )


def t_test(moments: DataFrame, equal_var: bool = False) -> DataFrame:
    """Two-sample t-test from :func:`group_moments`: Welch (default) or pooled
    variance; t, df and p are NULL when a group has fewer than two values or
    both variances are 0."""
    na, nb = F.col("n_a").cast("double"), F.col("n_b").cast("double")
    va, vb = F.col("var_a"), F.col("var_b")
    valid = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ~((va == 0) & (vb == 0))
    diff = F.col("mean_a") - F.col("mean_b")
    if equal_var:
        pooled = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
        t = diff / F.sqrt(pooled * (F.lit(1.0) / na + F.lit(1.0) / nb))
        dof = na + nb - 2
    else:
        u, v = va / na, vb / nb
        t = diff / F.sqrt(u + v)
        dof = (u + v) * (u + v) / (u * u / (na - 1) + v * v / (nb - 1))
    out = moments.select("*", F.when(valid, t).alias("t"), F.when(valid, dof).alias("df"))
    return out.withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df")))


def chi_square(rows: DataFrame, count_cols: Sequence[str], yates: bool = False) -> DataFrame:
    """Chi-square test of independence on a contingency table given as one row
    per table row with one count column per table column (zeros included).

    Rows and columns with a zero total are dropped. Returns one row with ``n``,
    the number of kept rows ``rows``, ``chi2``, ``df`` and ``p_value``;
    ``chi2`` and ``p_value`` are NULL when df is 0. With ``yates`` and df = 1
    the continuity correction applies. The per-row work is a single pass that
    reads the grand and column totals as one scalar row.
    """
    cols = list(count_cols)
    with_total = rows.withColumn("_rt", sum((F.col(c) for c in cols), F.lit(0))).where(F.col("_rt") > 0)
    totals = with_total.agg(
        F.sum("_rt").alias("_n"), F.count(F.lit(1)).alias("_r"), *[F.sum(c).alias(f"_ct_{c}") for c in cols]
    )

    def dof(total):
        kept_cols = sum((F.when(total(f"_ct_{c}") > 0, 1).otherwise(0) for c in cols), F.lit(0))
        return F.when(total("_r") > 0, (total("_r") - 1) * (kept_cols - 1)).otherwise(F.lit(0))

    scalar_row = totals.select(F.struct(*totals.columns)).scalar()

    def tot(name):
        return scalar_row[name]

    cells = []
    for c in cols:
        e = F.col("_rt") * tot(f"_ct_{c}") / tot("_n")
        dev = F.abs(F.col(c) - e)
        if yates:
            dev = F.when(dof(tot) == 1, dev - 0.5).otherwise(dev)
        cells.append(F.when(tot(f"_ct_{c}") > 0, dev * dev / e).otherwise(F.lit(0.0)))
    chi2 = with_total.agg(F.sum(sum(cells, F.lit(0.0)))).scalar()
    out = totals.withColumn("_chi2", chi2).withColumn("_df", dof(F.col)).select(
        F.col("_n").cast("bigint").alias("n"),
        F.col("_r").cast("bigint").alias("rows"),
        F.when(F.col("_df") > 0, F.col("_chi2")).alias("chi2"),
        F.coalesce(F.col("_df"), F.lit(0)).cast("int").alias("df"),
    )
    return out.withColumn("p_value", chi2_upper_p(F.col("chi2"), F.col("df")))

