"""Brand scorecards, substitution, drill-down extracts, re-engagement
audiences and approximate counts for very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.functions.columns import clean_brand, safe_ratio
from cartscope.operators import audience
from cartscope.operators.cohorts import cohort_counts, item_units
from cartscope.plans.common import CLEAN_ROWS_SQL, ITEM_UNITS_SQL, load_clean, load_units, load_valid
from cartscope.sources.tables import read_table, register_views


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per brand (missing as ``Unknown Brand``): clean views, carts and
    purchases, carted items by cohort, conversion and removal rates, and the
    mean unit price of its carted items."""
    t = F.col("event_type")
    traffic = (
        load_clean(spark, data_dir)
        .groupBy(clean_brand("brand").alias("brand"))
        .agg(
            F.count_if(t == "view").alias("views"),
            F.count_if(t == "cart").alias("carts"),
            F.count_if(t == "purchase").alias("purchases"),
        )
    )
    units = load_units(spark, data_dir)
    per = cohort_counts(units, "brand").join(
        units.groupBy("brand").agg(F.avg(F.col("price").cast("double")).alias("mean_price")), "brand"
    )
    out = traffic.join(per, "brand", "left")
    z = [F.coalesce(c, F.lit(0)).alias(c) for c in ("units", "n_a", "n_b", "n_c")]
    out = out.select("brand", "views", "carts", "purchases", *z, "mean_price")
    return out.select(
        "brand", "views", "carts", "purchases", "units", "n_a", "n_b", "n_c",
        safe_ratio("n_a", "units").alias("conversion_rate"),
        safe_ratio("n_c", "units").alias("removal_rate"),
        "mean_price",
    )


BRAND_SCORECARD_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
tr AS (SELECT coalesce(nullif(trim(brand), ''), 'Unknown Brand') AS brand, count(*) FILTER (WHERE event_type = 'view') AS views,
              count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
       FROM clean GROUP BY 1),
u AS (SELECT brand, count(*) AS units, count(*) FILTER (WHERE group_type = 'A') AS n_a,
             count(*) FILTER (WHERE group_type = 'B') AS n_b, count(*) FILTER (WHERE group_type = 'C') AS n_c,
             avg(price::DOUBLE) AS mean_price FROM units GROUP BY 1)
SELECT brand, CAST(views AS BIGINT) AS views, CAST(carts AS BIGINT) AS carts, CAST(purchases AS BIGINT) AS purchases,
       CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(n_a, 0) AS BIGINT) AS n_a,
       CAST(coalesce(n_b, 0) AS BIGINT) AS n_b, CAST(coalesce(n_c, 0) AS BIGINT) AS n_c,
       n_a / nullif(units, 0)::DOUBLE AS conversion_rate, n_c / nullif(units, 0)::DOUBLE AS removal_rate, mean_price
FROM tr LEFT JOIN u USING (brand)"""
)


def brand_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each brand's lost carted items: how many were followed by a rival
    brand's purchase in the same session and category, and the mean price gap."""
    events = load_valid(spark, data_dir)
    return audience.brand_substitution(item_units(events), events)


BRAND_SUBSTITUTION_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
b AS (SELECT user_id, user_session, category_id, nullif(trim(brand), '') AS rival_brand, avg(price::DOUBLE) AS rival_price
      FROM clean WHERE event_type = 'purchase' AND user_session IS NOT NULL AND nullif(trim(brand), '') IS NOT NULL
      GROUP BY 1, 2, 3, 4)
SELECT u.known_brand AS brand, b.rival_brand, CAST(count(*) AS BIGINT) AS units, avg(b.rival_price - u.price::DOUBLE) AS mean_price_gap
FROM units u JOIN b USING (user_id, user_session, category_id)
WHERE u.group_type <> 'A' AND u.known_brand IS NOT NULL AND b.rival_brand <> u.known_brand
GROUP BY 1, 2"""
)


# Spark SQL run over the registered views: rows of the loss-representative
# (largest share gap) and purchase-representative (smallest) brands.
REPRESENTATIVE_DETAIL_SPARK_SQL = """
WITH kb AS (SELECT *, nullif(trim(raw_brand), '') AS kbrand FROM cohort_units),
per AS (SELECT kbrand AS brand, count_if(group_type = 'A') AS n_a, count_if(group_type = 'C') AS n_c
        FROM kb WHERE kbrand IS NOT NULL GROUP BY kbrand),
gap AS (SELECT brand, coalesce(try_divide(n_c, (SELECT sum(n_c) FROM per)), 0)
                     - coalesce(try_divide(n_a, (SELECT sum(n_a) FROM per)), 0) AS g FROM per),
roles AS (SELECT brand, 'loss' AS role FROM (SELECT brand FROM gap ORDER BY g DESC, brand LIMIT 1)
          UNION ALL
          SELECT brand, 'purchase' AS role FROM (SELECT brand FROM gap ORDER BY g ASC, brand LIMIT 1))
SELECT u.user_id, u.user_session, u.product_id, u.kbrand AS brand, u.price, u.category_id, u.category_code,
       u.group_type, r.role
FROM kb u JOIN roles r ON u.kbrand = r.brand
"""


def brand_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the cleaned log (``clean_events``) and the cohort table
    (``cohort_units``) as SQL views, then extract price, category and cohort
    rows of the loss- and purchase-representative brands for drill-down."""
    units = load_units(spark, data_dir)
    register_views(clean_events=load_clean(spark, data_dir), cohort_units=units)
    return spark.sql(REPRESENTATIVE_DETAIL_SPARK_SQL)


BRAND_DETAIL_EXTRACT_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
per AS (SELECT known_brand AS brand, count(*) FILTER (WHERE group_type = 'A') AS n_a,
               count(*) FILTER (WHERE group_type = 'C') AS n_c FROM units WHERE known_brand IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(n_a) AS ta, sum(n_c) AS tc FROM per),
gap AS (SELECT brand, coalesce(n_c / nullif(tc, 0)::DOUBLE, 0) - coalesce(n_a / nullif(ta, 0)::DOUBLE, 0) AS g FROM per, tot),
roles AS (SELECT brand, 'loss' AS role FROM (SELECT brand FROM gap ORDER BY g DESC, brand LIMIT 1)
          UNION ALL SELECT brand, 'purchase' FROM (SELECT brand FROM gap ORDER BY g ASC, brand LIMIT 1))
SELECT u.user_id, u.user_session, u.product_id, u.known_brand AS brand, u.price, u.category_id, u.category_code,
       u.group_type, r.role
FROM units u JOIN roles r ON u.known_brand = r.brand"""
)


def open_cart_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reminder cut-off of the reminder-slot table: recently active
    shoppers and the products still sitting in their carts."""
    slots = read_table(spark, data_dir, "reminder_slots")
    return audience.open_cart_audience(load_valid(spark, data_dir), slots)


OPEN_CART_AUDIENCE_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
k AS (SELECT * FROM clean WHERE event_type IN ('cart', 'remove_from_cart', 'purchase')),
lt AS (SELECT s.slot_id, k.user_id, k.product_id, max(k.event_time) AS t FROM reminder_slots s JOIN k ON k.event_time <= s.as_of
       GROUP BY 1, 2, 3),
op AS (SELECT lt.slot_id, lt.user_id, lt.product_id FROM lt JOIN k ON k.user_id = lt.user_id AND k.product_id = lt.product_id
       AND k.event_time = lt.t GROUP BY 1, 2, 3 HAVING bool_and(k.event_type = 'cart')),
ac AS (SELECT DISTINCT s.slot_id, c.user_id FROM reminder_slots s JOIN clean c
       ON c.event_time BETWEEN s.as_of - to_hours(s.active_within_hours) AND s.as_of)
SELECT op.slot_id, op.user_id, op.product_id FROM op JOIN ac USING (slot_id, user_id)"""
)


def approx_distinct_users_by_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day: exact clean row count and a HyperLogLog++ estimate of distinct
    shoppers (relative standard deviation ``rsd``)."""
    clean = load_clean(spark, data_dir)
    return clean.groupBy(F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("user_id", rsd).alias("users")
    )


def approx_distinct_sessions_by_brand(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per brand (missing as ``Unknown Brand``): exact clean row count and a
    HyperLogLog++ estimate of distinct sessions touching it."""
    clean = load_clean(spark, data_dir)
    return clean.groupBy(clean_brand("brand").alias("brand")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("user_session", rsd).alias("sessions")
    )


def heavy_hitter_products(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all clean cart rows.

    Counts are exact: a hash aggregation with map-side combining sends at most
    one partial count per product per task through the shuffle, so even the
    hottest product costs one row per task, and the total is a scalar
    subquery summed from those counts."""
    carts = load_clean(spark, data_dir).where(F.col("event_type") == "cart")
    per = carts.groupBy("product_id").agg(F.count(F.lit(1)).alias("carts"))
    total = per.agg(F.sum("carts")).scalar()
    return per.where(F.col("carts") >= F.lit(share) * total).select("product_id", "carts")
