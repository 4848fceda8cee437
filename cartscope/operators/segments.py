"""Shoppers grouped by how much they cart, buy and remove, and at what price."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartscope.functions.columns import safe_ratio
from cartscope.operators.cohorts import cohort_counts

FIGURES = ["units", "conversion_rate", "removal_rate", "mean_price"]


def shopper_figures(units: DataFrame) -> DataFrame:
    """Per user: carted items, the shares bought and removed, and the mean price."""
    # Prices are decimals, so their sum is the same in any order and equal baskets give equal means.
    per_user = cohort_counts(units, "user_id").join(units.groupBy("user_id").agg(F.sum("price").alias("spent")), "user_id")
    return per_user.select(
        "user_id",
        "units",
        safe_ratio("n_a", "units").alias("conversion_rate"),
        safe_ratio("n_c", "units").alias("removal_rate"),
        safe_ratio("spent", "units").alias("mean_price"),
    )


def with_segments(figures: DataFrame, k: int = 4, starts: int = 5) -> DataFrame:
    """``figures`` with ``segment``, a number below ``k``: 0 for the segment that buys the largest share of what it carts.

    Users are clustered by k-means on the logarithms of items and mean price and on both rates, each scaled to
    mean 0 and standard deviation 1. Users with equal figures are one weighted point, so they always share a
    segment and large groups of alike users cost one row. Of several starts the tightest clustering that fills
    all segments is kept. With fewer than ``k`` different users there are as many segments as these.
    """
    if k < 1 or starts < 1:
        raise ValueError("k and starts must be positive")
    logs = figures.select("*", F.log("units").alias("_items"), F.log1p("mean_price").alias("_price"))
    traits = ["_items", "conversion_rate", "removal_rate", "_price"]
    spread = logs.agg(*[f(c).alias(f"{name}{c}") for c in traits for name, f in (("mean_", F.avg), ("sd_", F.stddev_pop))]).first()
    scaled = [(F.col(c) - spread[f"mean_{c}"]) / spread[f"sd_{c}"] if spread[f"sd_{c}"] else F.lit(0.0) for c in traits]
    placed = logs.withColumn("features", array_to_vector(F.array(*scaled)))
    points = placed.groupBy(*FIGURES).agg(F.first("features").alias("features"), F.count("*").cast("double").alias("users")).persist()
    try:
        k = min(k, len(points.select("units").take(k)))
        if k < 2:
            return figures.withColumn("segment", F.lit(0))
        fits = [KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, weightCol="users").fit(points) for seed in range(starts)]
        filled = lambda model: sum(size > 0 for size in model.summary.clusterSizes)
        best = min(fits, key=lambda model: (-filled(model), model.summary.trainingCost))
        sizes, centers = best.summary.clusterSizes, best.clusterCenters()
    finally:
        points.unpersist()
    order = sorted((i for i, size in enumerate(sizes) if size), key=lambda i: -centers[i][1])
    number = F.array(*[F.lit(order.index(i) if i in order else None).cast("int") for i in range(len(sizes))])
    return best.transform(placed).select(*figures.columns, number[F.col("prediction")].alias("segment"))
