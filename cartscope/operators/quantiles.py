"""Exact quantiles from value counts.

Prices in cents and delays in whole seconds have few distinct values, however
many rows there are. Counting each value first leaves a small table per group,
and tied rows are merged before they ever reach one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: str, groups: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """Quantiles of ``value`` per group, linearly interpolated between sorted
    values at position ``p * (n - 1)`` counted from 0 (so the 0.5 quantile of
    an even count is the mean of the two middle values).

    Returns one row per group with ``n`` and one column ``q_<i>`` per entry of
    ``probs`` (NULL for an empty group). NULL values are ignored.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).cast("double").alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    found = counts.groupBy(*groups).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n"), F.percentile("_x", F.array(*[F.lit(float(p)) for p in probs]), F.col("_n")).alias("_q")
    )
    return found.select(*groups, "n", *[F.col("_q")[i].alias(f"q_{i}") for i in range(len(probs))])
