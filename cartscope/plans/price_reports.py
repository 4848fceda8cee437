"""Jobs on price: unit price and session basket value by cohort, price bands,
histograms, distribution overlap and significance tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.functions.columns import price_band, risk_verdict, safe_ratio
from cartscope.operators import stats
from cartscope.operators.baskets import session_baskets
from cartscope.operators.brands import known_brand_units
from cartscope.operators.cohorts import cohort_counts
from cartscope.operators.quantiles import exact_quantiles
from cartscope.plans.common import ITEM_UNITS_SQL, load_units, load_valid

# Default price band edges for the shop's price range: band i is
# [edge_i, edge_(i+1)), the last band also holds its upper edge.
DEFAULT_PRICE_EDGES = (0, 2, 5, 10, 20, 50, 100, 10000)


def _band_sql(col: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> str:
    """The same band rule as :func:`price_band`, as a DuckDB CASE expression."""
    parts = [f"CASE WHEN {col} IS NULL OR {col} < {edges[0]} OR {col} > {edges[-1]} THEN NULL"]
    for i, hi in enumerate(edges[1:-1]):
        parts.append(f"WHEN {col} < {hi} THEN {i}")
    parts.append(f"ELSE {len(edges) - 2} END")
    return " ".join(parts)


SESSIONS_SQL = (
    ITEM_UNITS_SQL
    + """,
sflags AS (SELECT user_id, user_session, bool_or(event_type = 'purchase') AS p, bool_or(event_type = 'remove_from_cart') AS r
           FROM clean WHERE user_session IS NOT NULL GROUP BY 1, 2),
sess AS (SELECT f.user_id, f.user_session, CAST(count(*) AS BIGINT) AS products, sum(f.price) AS basket_value,
                CASE WHEN g.p THEN 'A' WHEN g.r THEN 'C' ELSE 'B' END AS group_type
         FROM first_cart f JOIN sflags g USING (user_id, user_session) GROUP BY f.user_id, f.user_session, g.p, g.r)"""
)


def _describe(df: DataFrame, value: str) -> DataFrame:
    """n, mean, sample stddev, min, exact median and max of ``value`` per cohort."""
    x = df.withColumn("_v", F.col(value).cast("double"))
    basic = x.groupBy("group_type").agg(
        F.count("_v").alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    med = exact_quantiles(x, "_v", ["group_type"], [0.5]).select("group_type", F.col("q_0").alias("median"))
    return basic.join(med, "group_type").select("group_type", "n", "mean", "stddev", "min", "median", "max")


def _describe_sql(source: str, value: str) -> str:
    return f"""
SELECT group_type, CAST(count(*) AS BIGINT) AS n, avg({value}::DOUBLE) AS mean, stddev_samp({value}::DOUBLE) AS stddev,
       min({value}::DOUBLE) AS min, median({value}::DOUBLE) AS median, max({value}::DOUBLE) AS max
FROM {source} GROUP BY group_type"""


def price_stats_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of carted-item unit price for each cohort."""
    return _describe(load_units(spark, data_dir), "price")


PRICE_STATS_BY_COHORT_SQL = "WITH " + ITEM_UNITS_SQL + _describe_sql("units", "price")


def session_basket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per carting session: products carted, basket value and cohort."""
    return session_baskets(load_valid(spark, data_dir))


SESSION_BASKET_SUMMARY_SQL = "WITH " + SESSIONS_SQL + "\nSELECT * FROM sess"


def basket_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of session basket value for each session cohort."""
    return _describe(session_baskets(load_valid(spark, data_dir)), "basket_value")


BASKET_VALUE_STATS_SQL = "WITH " + SESSIONS_SQL + _describe_sql("sess", "basket_value")


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of carted-item price per cohort: quartiles, whiskers
    (furthest prices within 1.5 IQR of the quartiles) and outlier count."""
    units = load_units(spark, data_dir).withColumn("_v", F.col("price").cast("double"))
    q = exact_quantiles(units, "_v", ["group_type"], [0.25, 0.5, 0.75]).select(
        "group_type", "n", F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3")
    )
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    whiskers = units.join(F.broadcast(q.select("group_type", "_lo", "_hi")), "group_type").groupBy("group_type").agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(whiskers, "group_type").select(
        "group_type", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
    )


PRICE_BOX_STATS_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
q AS (SELECT group_type, count(*) AS n, quantile_cont(price::DOUBLE, 0.25) AS q1, quantile_cont(price::DOUBLE, 0.5) AS median,
             quantile_cont(price::DOUBLE, 0.75) AS q3 FROM units GROUP BY 1),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.group_type, CAST(b.n AS BIGINT) AS n, q1, median, q3,
       min(price::DOUBLE) FILTER (WHERE price::DOUBLE BETWEEN lo AND hi) AS whisker_low,
       max(price::DOUBLE) FILTER (WHERE price::DOUBLE BETWEEN lo AND hi) AS whisker_high,
       CAST(count(*) FILTER (WHERE NOT price::DOUBLE BETWEEN lo AND hi) AS BIGINT) AS outliers
FROM units u JOIN b USING (group_type) GROUP BY b.group_type, b.n, q1, median, q3"""
)


def loss_by_price_band(spark: SparkSession, data_dir: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> DataFrame:
    """Passive (B) and active (C) loss rate of carted items per price band,
    overall (brand NULL) and per brand, in one grouping-sets aggregation."""
    units = load_units(spark, data_dir).withColumn("band", price_band("price", edges)).where(F.col("band").isNotNull())
    g = F.col("group_type")
    out = units.rollup("band", "brand").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(g == "B").alias("n_b"),
        F.count_if(g == "C").alias("n_c"),
        F.grouping_id().alias("_gid"),
    )
    return out.where(F.col("_gid") < 3).select(
        "brand",
        F.col("band").cast("int").alias("band"),
        "units",
        "n_b",
        "n_c",
        safe_ratio("n_b", "units").alias("passive_loss_rate"),
        safe_ratio("n_c", "units").alias("active_loss_rate"),
    )


LOSS_BY_PRICE_BAND_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + f""",
b AS (SELECT *, {_band_sql('price')} AS band FROM units),
c AS (SELECT NULL AS brand, band, count(*) AS units, count(*) FILTER (WHERE group_type = 'B') AS n_b,
             count(*) FILTER (WHERE group_type = 'C') AS n_c FROM b WHERE band IS NOT NULL GROUP BY band
      UNION ALL
      SELECT brand, band, count(*), count(*) FILTER (WHERE group_type = 'B'), count(*) FILTER (WHERE group_type = 'C')
      FROM b WHERE band IS NOT NULL GROUP BY brand, band)
SELECT brand, CAST(band AS INTEGER) AS band, CAST(units AS BIGINT) AS units, CAST(n_b AS BIGINT) AS n_b,
       CAST(n_c AS BIGINT) AS n_c, n_b / units::DOUBLE AS passive_loss_rate, n_c / units::DOUBLE AS active_loss_rate FROM c"""
)


def price_histogram(spark: SparkSession, data_dir: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> DataFrame:
    """Price histogram of carted items per brand and cohort on shared bands;
    every brand with an item gets every cohort and band, empty bins as 0.

    The full grid is made by exploding each brand's row into its (cohort, band)
    cells, not by a cross join."""
    units = load_units(spark, data_dir)
    counts = (
        units.withColumn("band", price_band("price", edges))
        .where(F.col("band").isNotNull())
        .groupBy("brand", "group_type", "band")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = F.array(
        *[F.struct(F.lit(g).alias("group_type"), F.lit(b).alias("band")) for g in ("A", "B", "C") for b in range(len(edges) - 1)]
    )
    grid = units.select("brand").distinct().select("brand", F.inline(cells))
    return grid.join(counts, ["brand", "group_type", "band"], "left").select(
        "brand", "group_type", F.col("band").cast("int").alias("band"), F.coalesce("n", F.lit(0)).alias("n")
    )


PRICE_HISTOGRAM_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + f""",
b AS (SELECT brand, group_type, {_band_sql('price')} AS band FROM units),
g AS (SELECT DISTINCT brand FROM units),
grid AS (SELECT brand, gt.group_type, CAST(r.range AS INTEGER) AS band FROM g,
         (VALUES ('A'), ('B'), ('C')) gt(group_type), range({len(DEFAULT_PRICE_EDGES) - 1}) r),
c AS (SELECT brand, group_type, band, count(*) AS n FROM b WHERE band IS NOT NULL GROUP BY 1, 2, 3)
SELECT brand, group_type, band, CAST(coalesce(n, 0) AS BIGINT) AS n FROM grid LEFT JOIN c USING (brand, group_type, band)"""
)


def brand_price_histogram_by_category(
    spark: SparkSession, data_dir: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES
) -> DataFrame:
    """Price histogram of carted items per brand and category within each
    cohort, with each band's share of that cohort's items in the brand and
    category, to see which of a brand's categories and price ranges drive its
    losses. Every (brand, category) with an item gets all cohort and band
    cells, empty ones as 0; a missing category is its own value.

    One aggregation per (brand, category) counts all cohort x band cells as
    conditional counts, and the row is then unfolded into cells: no grid
    join, and a NULL category needs no null-safe matching.
    """
    units = load_units(spark, data_dir).withColumn("band", price_band("price", edges))
    n_bands = len(edges) - 1
    cohorts = ("A", "B", "C")
    per = units.groupBy("brand", "category_id").agg(
        *[
            F.count_if((F.col("group_type") == g) & (F.col("band") == b)).alias(f"_{g}{b}")
            for g in cohorts
            for b in range(n_bands)
        ]
    )
    cells = F.array(
        *[
            F.struct(
                F.lit(g).alias("group_type"),
                F.lit(b).alias("band"),
                F.col(f"_{g}{b}").alias("n"),
                sum((F.col(f"_{g}{k}") for k in range(n_bands)), F.lit(0)).alias("_t"),
            )
            for g in cohorts
            for b in range(n_bands)
        ]
    )
    return per.select("brand", "category_id", F.inline(cells)).select(
        "brand", "category_id", "group_type", "band", "n", safe_ratio("n", "_t").alias("share")
    )


BRAND_PRICE_HISTOGRAM_BY_CATEGORY_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + f""",
b AS (SELECT brand, category_id, group_type, {_band_sql('price')} AS band FROM units),
g AS (SELECT DISTINCT brand, category_id FROM units),
grid AS (SELECT brand, category_id, gt.group_type, CAST(r.range AS INTEGER) AS band FROM g,
         (VALUES ('A'), ('B'), ('C')) gt(group_type), range({len(DEFAULT_PRICE_EDGES) - 1}) r),
c AS (SELECT brand, category_id, group_type, band, count(*) AS n FROM b WHERE band IS NOT NULL GROUP BY 1, 2, 3, 4),
j AS (SELECT grid.brand, grid.category_id, grid.group_type, grid.band, CAST(coalesce(c.n, 0) AS BIGINT) AS n
      FROM grid LEFT JOIN c ON grid.brand IS NOT DISTINCT FROM c.brand
                            AND grid.category_id IS NOT DISTINCT FROM c.category_id
                            AND grid.group_type = c.group_type AND grid.band = c.band)
SELECT brand, category_id, group_type, band, n,
       n / nullif(sum(n) OVER (PARTITION BY brand, category_id, group_type), 0)::DOUBLE AS share FROM j"""
)


def price_distribution_overlap(
    spark: SparkSession, data_dir: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES
) -> DataFrame:
    """How much the price distributions of bought (A) and lost (B or C) carted
    items overlap: the sum over bands of the smaller of the two shares, from 0
    (disjoint) to 1 (identical)."""
    units = load_units(spark, data_dir).withColumn("band", price_band("price", edges)).where(F.col("band").isNotNull())
    is_a = F.col("group_type") == "A"
    per_band = units.groupBy("band").agg(F.count_if(is_a).alias("a"), F.count_if(~is_a).alias("l"))
    totals = per_band.agg(F.struct(F.sum("a").alias("n_a"), F.sum("l").alias("n_lost"))).scalar()
    overlap = per_band.agg(F.sum(F.least(safe_ratio("a", totals["n_a"]), safe_ratio("l", totals["n_lost"])))).scalar()
    out = per_band.agg(F.sum("a").alias("n_a"), F.sum("l").alias("n_lost")).withColumn("_o", overlap)
    valid = (F.col("n_a") > 0) & (F.col("n_lost") > 0)
    return out.select(
        F.coalesce("n_a", F.lit(0)).cast("bigint").alias("n_a"),
        F.coalesce("n_lost", F.lit(0)).cast("bigint").alias("n_lost"),
        F.when(valid, F.col("_o")).alias("overlap"),
    )


PRICE_DISTRIBUTION_OVERLAP_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + f""",
b AS (SELECT group_type, {_band_sql('price')} AS band FROM units),
pb AS (SELECT band, count(*) FILTER (WHERE group_type = 'A') AS a, count(*) FILTER (WHERE group_type <> 'A') AS l
       FROM b WHERE band IS NOT NULL GROUP BY band),
t AS (SELECT sum(a) AS n_a, sum(l) AS n_lost FROM pb)
SELECT CAST(coalesce(n_a, 0) AS BIGINT) AS n_a, CAST(coalesce(n_lost, 0) AS BIGINT) AS n_lost,
       CASE WHEN n_a > 0 AND n_lost > 0 THEN (SELECT sum(least(a / n_a, l / n_lost)) FROM pb, t) END AS overlap
FROM t"""
)


def brand_price_band_risk(spark: SparkSession, data_dir: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> DataFrame:
    """For each known brand and price band: A/B/C counts and the C-to-A
    loss-risk ratio with its verdict, to find price ranges prone to removal."""
    units = known_brand_units(load_units(spark, data_dir)).withColumn("band", price_band("price", edges))
    counts = cohort_counts(units.where(F.col("band").isNotNull()), "brand", "band")
    ratio = safe_ratio("n_c", "n_a")
    return counts.select(
        "brand", F.col("band").cast("int").alias("band"), "n_a", "n_b", "n_c", ratio.alias("risk_ratio"), risk_verdict(ratio).alias("verdict")
    )


BRAND_PRICE_BAND_RISK_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + f""",
b AS (SELECT known_brand AS brand, group_type, {_band_sql('price')} AS band FROM units WHERE known_brand IS NOT NULL),
c AS (SELECT brand, CAST(band AS INTEGER) AS band, CAST(count(*) FILTER (WHERE group_type = 'A') AS BIGINT) AS n_a,
             CAST(count(*) FILTER (WHERE group_type = 'B') AS BIGINT) AS n_b,
             CAST(count(*) FILTER (WHERE group_type = 'C') AS BIGINT) AS n_c FROM b WHERE band IS NOT NULL GROUP BY 1, 2)
SELECT *, n_c / nullif(n_a, 0)::DOUBLE AS risk_ratio,
       CASE WHEN n_a = 0 THEN NULL WHEN n_c > n_a THEN 'loss_risk' WHEN n_c < n_a THEN 'purchase_leaning' ELSE 'neutral' END AS verdict
FROM c"""
)


def conversion_by_dimensions(spark: SparkSession, data_dir: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> DataFrame:
    """Conversion and abandonment of carted items by category code, price band
    and cart hour side by side, from one grouping-sets aggregation."""
    units = load_units(spark, data_dir).select(
        "group_type",
        F.col("category_code").alias("d_code"),
        price_band("price", edges).cast("string").alias("d_band"),
        F.col("cart_hour").cast("string").alias("d_hour"),
    )
    out = units.groupingSets([["d_code"], ["d_band"], ["d_hour"]], "d_code", "d_band", "d_hour").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("group_type") == "A").alias("n_a"),
        F.grouping_id().alias("_gid"),
    )
    dim = F.when(F.col("_gid") == 3, "category_code").when(F.col("_gid") == 5, "price_band").otherwise("cart_hour")
    value = F.when(F.col("_gid") == 3, F.col("d_code")).when(F.col("_gid") == 5, F.col("d_band")).otherwise(F.col("d_hour"))
    conv = safe_ratio("n_a", "units")
    return out.select(
        dim.alias("dimension"), value.alias("value"), "units", "n_a", conv.alias("conversion_rate"), (F.lit(1.0) - conv).alias("abandonment_rate")
    )


CONVERSION_BY_DIMENSIONS_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + f""",
d AS (SELECT 'category_code' AS dimension, category_code AS value, group_type FROM units
      UNION ALL SELECT 'price_band', CAST({_band_sql('price')} AS VARCHAR), group_type FROM units
      UNION ALL SELECT 'cart_hour', CAST(cart_hour AS VARCHAR), group_type FROM units)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS units, CAST(count(*) FILTER (WHERE group_type = 'A') AS BIGINT) AS n_a,
       count(*) FILTER (WHERE group_type = 'A') / count(*)::DOUBLE AS conversion_rate,
       1 - count(*) FILTER (WHERE group_type = 'A') / count(*)::DOUBLE AS abandonment_rate
FROM d GROUP BY 1, 2"""
)


def price_t_test(spark: SparkSession, data_dir: str, equal_var: bool = False) -> DataFrame:
    """Two-sample t-test of unit price between bought (A) and lost (B, C)
    carted items; Welch by default, pooled variance with ``equal_var``."""
    units = load_units(spark, data_dir)
    is_a = F.col("group_type") == "A"
    return stats.t_test(stats.group_moments(units, "price", is_a, ~is_a), equal_var)


def _t_sql(source: str, value: str) -> str:
    return f""",
m AS (SELECT count(*) FILTER (WHERE group_type = 'A') AS n_a, count(*) FILTER (WHERE group_type <> 'A') AS n_b,
             avg({value}::DOUBLE) FILTER (WHERE group_type = 'A') AS mean_a, avg({value}::DOUBLE) FILTER (WHERE group_type <> 'A') AS mean_b,
             var_samp({value}::DOUBLE) FILTER (WHERE group_type = 'A') AS var_a,
             var_samp({value}::DOUBLE) FILTER (WHERE group_type <> 'A') AS var_b FROM {source}),
t AS (SELECT *, CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (var_a = 0 AND var_b = 0)
                     THEN (mean_a - mean_b) / sqrt(var_a / n_a + var_b / n_b) END AS t,
             CASE WHEN n_a >= 2 AND n_b >= 2 AND NOT (var_a = 0 AND var_b = 0)
                  THEN power(var_a / n_a + var_b / n_b, 2) / (power(var_a / n_a, 2) / (n_a - 1) + power(var_b / n_b, 2) / (n_b - 1)) END AS df
      FROM m)
SELECT CAST(n_a AS BIGINT) AS n_a, CAST(n_b AS BIGINT) AS n_b, mean_a, mean_b, var_a, var_b, t, df FROM t"""


# The t statistic and degrees of freedom; the p-value is checked separately
# against fixed values because DuckDB has no Student t distribution.
PRICE_T_TEST_SQL = "WITH " + ITEM_UNITS_SQL + _t_sql("units", "price")


def basket_value_t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of session basket value between buying (A) and losing (B,
    C) sessions."""
    baskets = session_baskets(load_valid(spark, data_dir))
    is_a = F.col("group_type") == "A"
    return stats.t_test(stats.group_moments(baskets, "basket_value", is_a, ~is_a), False)


BASKET_VALUE_T_TEST_SQL = "WITH " + SESSIONS_SQL + _t_sql("sess", "basket_value")


def price_band_chi_square(spark: SparkSession, data_dir: str, edges: Sequence[float] = DEFAULT_PRICE_EDGES) -> DataFrame:
    """Chi-square test of whether a carted item's cohort depends on its price band."""
    units = load_units(spark, data_dir).withColumn("band", price_band("price", edges)).where(F.col("band").isNotNull())
    table = cohort_counts(units, "band")
    return stats.chi_square(table, ["n_a", "n_b", "n_c"]).select("n", "chi2", "df", "p_value")


def approx_price_quantiles_by_brand(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles of carted items for every brand (missing
    brands as ``Unknown Brand``), from one mergeable sketch per brand; the rank
    error is at most n / ``accuracy``."""
    probs = [0.25, 0.5, 0.75]
    units = load_units(spark, data_dir)
    agg = units.groupBy("brand").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(F.col("price").cast("double"), probs, accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("brand", "n", F.inline(pairs)).select("brand", "q", "n", "value")


def approx_basket_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (0.25, 0.5, 0.75, 0.9, 0.99) of session basket value
    per session cohort, with exact session counts."""
    probs = [0.25, 0.5, 0.75, 0.9, 0.99]
    baskets = session_baskets(load_valid(spark, data_dir))
    agg = baskets.groupBy("group_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("basket_value").cast("double"), probs, accuracy).alias("_v"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("group_type", "n", F.inline(pairs)).select("group_type", "q", "n", "value")
