"""Jobs that compare brands across the purchased (A), left (B) and removed (C)
cohorts of carted items, and across the morning and evening dayparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.operators import brands as ops
from cartscope.operators.cleaning import range_hours
from cartscope.plans.common import BRAND_DAYPART_CELLS_SQL, ITEM_UNITS_SQL, load_units
from cartscope.sources.tables import read_table


def brand_daypart_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each known brand and daypart (morning 8-11, evening 18-21 by cart
    hour): the A/B/C counts and percentages and the C-to-A loss-risk ratio with
    its verdict. Answers whether a brand loses carts because of the brand or
    because of the time of day."""
    cells = ops.brand_daypart_cells(load_units(spark, data_dir))
    return ops.risk_report(cells)


BRAND_DAYPART_RISK_REPORT_SQL = (
    "WITH "
    + BRAND_DAYPART_CELLS_SQL
    + """
SELECT brand, daypart, n_a, n_b, n_c,
       round(100.0 * n_a / units, 2) AS pct_a,
       round(100.0 * n_b / units, 2) AS pct_b,
       round(100.0 * n_c / units, 2) AS pct_c,
       n_c / nullif(n_a, 0)::DOUBLE AS risk_ratio,
       CASE WHEN n_a = 0 THEN NULL WHEN n_c > n_a THEN 'loss_risk'
            WHEN n_c < n_a THEN 'purchase_leaning' ELSE 'neutral' END AS verdict
FROM cells"""
)


def brand_preference_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known brand's count and share of the A, B and C cohorts."""
    return ops.brand_preference(load_units(spark, data_dir))


BRAND_PREFERENCE_SHARES_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
c AS (SELECT group_type, known_brand AS brand, CAST(count(*) AS BIGINT) AS n
      FROM units WHERE known_brand IS NOT NULL GROUP BY 1, 2)
SELECT group_type, brand, n, n / sum(n) OVER (PARTITION BY group_type)::DOUBLE AS share FROM c"""
)


def brand_share_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known brand, its share of removed items minus its share of bought
    items, in percentage points."""
    return ops.brand_share_gap(load_units(spark, data_dir))


SHARE_GAP_SQL = (
    ITEM_UNITS_SQL
    + """,
per_brand AS (
  SELECT known_brand AS brand,
         count(*) FILTER (WHERE group_type = 'A') AS n_a,
         count(*) FILTER (WHERE group_type = 'C') AS n_c
  FROM units WHERE known_brand IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(n_a) AS ta, sum(n_c) AS tc FROM per_brand),
gap AS (
  SELECT brand, coalesce(n_a / nullif(ta, 0)::DOUBLE, 0) AS share_a,
         coalesce(n_c / nullif(tc, 0)::DOUBLE, 0) AS share_c
  FROM per_brand, tot)"""
)

BRAND_SHARE_GAP_SQL = "WITH " + SHARE_GAP_SQL + "\nSELECT brand, share_a, share_c, 100 * (share_c - share_a) AS gap_pp FROM gap"


def top_brands_per_cohort(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each cohort's ``k`` most common known brands (ties by name)."""
    return ops.top_brands(load_units(spark, data_dir), k)


TOP_BRANDS_PER_COHORT_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
c AS (SELECT group_type, known_brand AS brand, CAST(count(*) AS BIGINT) AS units
      FROM units WHERE known_brand IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY group_type ORDER BY units DESC, brand) AS INTEGER) AS rank FROM c)
SELECT group_type, rank, brand, units FROM r WHERE rank <= 10"""
)


def representative_brands(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The loss-representative (largest share gap) and purchase-representative
    (smallest share gap) brands."""
    return ops.representative_brands(load_units(spark, data_dir), k)


REPRESENTATIVE_BRANDS_SQL = (
    "WITH "
    + SHARE_GAP_SQL
    + """,
g AS (SELECT brand, 100 * (share_c - share_a) AS gap_pp FROM gap)
SELECT * FROM (
  SELECT 'loss' AS role, CAST(row_number() OVER (ORDER BY gap_pp DESC, brand) AS INTEGER) AS rank, brand, gap_pp FROM g
  UNION ALL
  SELECT 'purchase', CAST(row_number() OVER (ORDER BY gap_pp ASC, brand) AS INTEGER), brand, gap_pp FROM g
) WHERE rank <= 1"""
)


def brand_dominance_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand pairs where one brand's best-daypart loss risk still exceeds the
    other brand's worst-daypart loss risk."""
    cells = ops.brand_daypart_cells(load_units(spark, data_dir))
    return ops.brand_dominance(cells)


BRAND_DOMINANCE_PAIRS_SQL = (
    "WITH "
    + BRAND_DAYPART_CELLS_SQL
    + """,
r AS (SELECT brand, min(n_c / nullif(n_a, 0)::DOUBLE) AS low, max(n_c / nullif(n_a, 0)::DOUBLE) AS high,
             count(n_c / nullif(n_a, 0)::DOUBLE) AS k
      FROM cells GROUP BY brand HAVING count(n_c / nullif(n_a, 0)::DOUBLE) = 2)
SELECT x.brand AS dominant, y.brand AS dominated, x.low AS x_low, y.high AS y_high
FROM r x JOIN r y ON x.low > y.high AND x.brand <> y.brand"""
)


def daypart_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand: evening minus morning in purchase share, removal share and
    loss-risk ratio."""
    cells = ops.brand_daypart_cells(load_units(spark, data_dir))
    return ops.daypart_shift(cells)


DAYPART_SHIFT_SQL = (
    "WITH "
    + BRAND_DAYPART_CELLS_SQL
    + """,
p AS (SELECT brand, daypart, 100.0 * n_a / units AS pa, 100.0 * n_c / units AS pc,
             n_c / nullif(n_a, 0)::DOUBLE AS r FROM cells)
SELECT m.brand, e.pa - m.pa AS d_pct_a, e.pc - m.pc AS d_pct_c, e.r - m.r AS d_ratio
FROM p m JOIN p e ON m.brand = e.brand AND m.daypart = 'morning' AND e.daypart = 'evening'"""
)


def brand_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log loss-risk of brand x daypart cells into a brand effect, a
    daypart effect and their interaction."""
    cells = ops.brand_daypart_cells(load_units(spark, data_dir))
    return ops.brand_time_effects(cells)


BRAND_TIME_EFFECTS_SQL = (
    "WITH "
    + BRAND_DAYPART_CELLS_SQL
    + """,
ok AS (SELECT * FROM cells WHERE n_a > 0 AND n_c > 0),
kb AS (SELECT brand FROM ok GROUP BY brand HAVING count(*) = 2),
k AS (SELECT brand, daypart, ln(n_c / n_a::DOUBLE) AS log_ratio FROM ok WHERE brand IN (SELECT brand FROM kb)),
g AS (SELECT avg(log_ratio) AS g FROM k),
b AS (SELECT brand, avg(log_ratio) AS bm FROM k GROUP BY brand),
d AS (SELECT daypart, avg(log_ratio) AS dm FROM k GROUP BY daypart)
SELECT k.brand, k.daypart, log_ratio, bm - g AS brand_effect, dm - g AS daypart_effect,
       log_ratio - g - (bm - g) - (dm - g) AS interaction
FROM k JOIN b USING (brand) JOIN d USING (daypart), g"""
)


def brand_mix_by_daypart(spark: SparkSession, data_dir: str, range_set: str = "daypart") -> DataFrame:
    """Each known brand's share of known-brand carted items within every named
    daypart of the hour-range table (ranges may wrap midnight)."""
    units = ops.known_brand_units(load_units(spark, data_dir))
    per_hour = units.groupBy("brand", F.col("cart_hour").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    ranges = read_table(spark, data_dir, "hour_ranges").where(F.col("range_set") == range_set)
    hours = range_hours(ranges).select(F.col("range_name").alias("daypart"), "hour")
    counts = per_hour.join(hours, "hour").groupBy("daypart", "brand").agg(F.sum("n").alias("units"))
    return ops.with_share(counts, "units", ["daypart"], small=False).select("daypart", "brand", "units", "share")


BRAND_MIX_BY_DAYPART_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
r AS (SELECT range_name, first_hour, last_hour FROM hour_ranges WHERE range_set = 'daypart'),
t AS (SELECT r.range_name AS daypart, u.known_brand AS brand FROM units u JOIN r
      ON (CASE WHEN r.first_hour <= r.last_hour THEN u.cart_hour BETWEEN r.first_hour AND r.last_hour
               ELSE u.cart_hour >= r.first_hour OR u.cart_hour <= r.last_hour END)
      WHERE u.known_brand IS NOT NULL),
c AS (SELECT daypart, brand, CAST(count(*) AS BIGINT) AS units FROM t GROUP BY 1, 2)
SELECT daypart, brand, units, units / sum(units) OVER (PARTITION BY daypart)::DOUBLE AS share FROM c"""
)

