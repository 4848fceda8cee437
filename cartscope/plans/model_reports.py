"""Jobs that test or model how the cohorts depend on brand, daypart and price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.functions.columns import daypart
from cartscope.operators import stats
from cartscope.operators.brands import brand_daypart_cells, known_brand_units
from cartscope.operators.cohorts import cohort_counts
from cartscope.operators.models import cell_logit, propensity_scores
from cartscope.plans.common import load_units


def brand_cohort_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of whether a carted item's cohort depends on its (known)
    brand: one table row per brand, columns A, B and C."""
    table = cohort_counts(known_brand_units(load_units(spark, data_dir)), "brand")
    out = stats.chi_square(table, ["n_a", "n_b", "n_c"])
    return out.select("n", F.col("rows").alias("brands"), "chi2", "df", "p_value")


def cohort_daypart_chi_square(spark: SparkSession, data_dir: str, yates: bool = False) -> DataFrame:
    """Chi-square test of independence between cohort and daypart of carting
    (morning 8-11, evening 18-21); ``yates`` applies the continuity correction
    when df is 1."""
    units = load_units(spark, data_dir).withColumn("daypart", daypart("cart_hour"))
    dp = F.col("daypart")
    table = units.where(dp.isNotNull()).groupBy("group_type").agg(
        F.count_if(dp == "morning").alias("morning"), F.count_if(dp == "evening").alias("evening")
    )
    return stats.chi_square(table, ["morning", "evening"], yates).select("n", "chi2", "df", "p_value")


def brand_daypart_logit_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum-likelihood logit of removal (C) versus purchase (A) on brand and
    daypart, to separate the brand's effect from the time of day's. Uses A and
    C items carted in the morning or evening, of known brands with both A and
    C items there."""
    cells = brand_daypart_cells(load_units(spark, data_dir))
    both = cells.groupBy("brand").agg(F.sum("n_a").alias("_a"), F.sum("n_c").alias("_c"))
    keep = both.where((F.col("_a") > 0) & (F.col("_c") > 0)).select("brand")
    return cell_logit(spark, cells.join(keep, "brand", "left_semi"))


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the chance that a carted item is bought from its earliest cart's
    price, hour, weekday, brand and category; train on shoppers whose id is not
    divisible by 5 and score the held-out items of the others."""
    units = load_units(spark, data_dir).withColumn("_y", (F.col("group_type") == "A").cast("int"))
    return propensity_scores(units, "_y", F.col("user_id") % 5 == 0)


def removal_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the chance that a carted item is actively removed (cohort C), with
    the same features and hold-out as the purchase model."""
    units = load_units(spark, data_dir).withColumn("_y", (F.col("group_type") == "C").cast("int"))
    return propensity_scores(units, "_y", F.col("user_id") % 5 == 0)
