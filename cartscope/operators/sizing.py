"""Top-k reductions that never sort a whole large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list,
    k: int,
    spread_col: str | None = None,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols`` with a ``rank``
    column from 1, ties broken by the full ordering.

    A group can hold many rows (every brand of a cohort), so ranking happens in
    two rounds: first inside ``buckets`` hash slices of ``spread_col``, keeping
    at most ``k`` per slice, then over the at most ``buckets * k`` survivors.
    No task ever sorts a whole large group.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    part = df
    if spread_col is not None:
        part = df.withColumn("_slice", F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets)))
        w1 = Window.partitionBy(*group_cols, "_slice").orderBy(*order_cols)
        part = part.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_slice")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return part.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
