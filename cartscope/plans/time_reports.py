"""Jobs on the time of carting: hour of day, named hour ranges, weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.functions.columns import event_hour, safe_ratio
from cartscope.operators.brands import with_share
from cartscope.operators.cleaning import range_hours
from cartscope.operators.cohorts import cohort_counts, label_units
from cartscope.plans.common import ITEM_UNITS_SQL, load_valid
from cartscope.plans.event_reports import hour_grid
from cartscope.plans.common import load_clean
from cartscope.sources.tables import read_table


def _timed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    units = label_units(load_valid(spark, data_dir), "item", "time")
    return units.withColumn("cart_hour", event_hour("cart_time"))


def conversion_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour of the day (all 24): clean cart rows in that hour, carted
    items first carted then, and their conversion and removal rates."""
    per_hour = cohort_counts(_timed_units(spark, data_dir), F.col("cart_hour").alias("hour"))
    cart_rows = (
        load_clean(spark, data_dir)
        .where(F.col("event_type") == "cart")
        .groupBy(event_hour("event_time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("cart_rows"))
    )
    out = hour_grid(spark).join(cart_rows, "hour", "left").join(per_hour, "hour", "left")
    z = {c: F.coalesce(c, F.lit(0)).alias(c) for c in ("cart_rows", "units", "n_a", "n_c")}
    out = out.select("hour", *z.values())
    return out.select(
        "*", safe_ratio("n_a", "units").alias("conversion_rate"), safe_ratio("n_c", "units").alias("removal_rate")
    )


CONVERSION_BY_HOUR_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
r AS (SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS cart_rows FROM clean WHERE event_type = 'cart' GROUP BY 1),
u AS (SELECT cart_hour AS hour, count(*) AS units, count(*) FILTER (WHERE group_type = 'A') AS n_a,
             count(*) FILTER (WHERE group_type = 'C') AS n_c FROM units GROUP BY 1)
SELECT hour, CAST(coalesce(cart_rows, 0) AS BIGINT) AS cart_rows, CAST(coalesce(units, 0) AS BIGINT) AS units,
       CAST(coalesce(n_a, 0) AS BIGINT) AS n_a, CAST(coalesce(n_c, 0) AS BIGINT) AS n_c,
       n_a / nullif(units, 0)::DOUBLE AS conversion_rate, n_c / nullif(units, 0)::DOUBLE AS removal_rate
FROM h LEFT JOIN r USING (hour) LEFT JOIN u USING (hour)"""
)


def hourly_cohort_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort's carted items over the 24 cart hours (72 rows, empty cells
    included) as counts and shares of the cohort."""
    counts = _timed_units(spark, data_dir).groupBy("group_type", F.col("cart_hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    letters = F.array(*[F.lit(g) for g in ("A", "B", "C")])
    grid = hour_grid(spark).select(F.explode(letters).alias("group_type"), "hour")
    full = F.broadcast(grid).join(counts, ["group_type", "hour"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return with_share(full, "n", ["group_type"]).select("group_type", "hour", "n", "share")


HOURLY_COHORT_DISTRIBUTION_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
g AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) v(group_type), (SELECT CAST(range AS INTEGER) AS hour FROM range(24))),
c AS (SELECT group_type, cart_hour AS hour, count(*) AS n FROM units GROUP BY 1, 2)
SELECT group_type, hour, CAST(coalesce(n, 0) AS BIGINT) AS n,
       coalesce(n, 0) / nullif(sum(coalesce(n, 0)) OVER (PARTITION BY group_type), 0)::DOUBLE AS share
FROM g LEFT JOIN c USING (group_type, hour)"""
)


def conversion_by_clock_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of carted items in every named hour range of the hour-range
    table (for example the morning cart peak and the evening loss peak).

    Items are first reduced to counts per cart hour (at most 24 rows per
    cohort), and only those counts meet the ranges, expanded to one row per
    covered hour, so the join never touches item rows."""
    per_hour = cohort_counts(_timed_units(spark, data_dir), F.col("cart_hour").alias("hour"))
    ranges = read_table(spark, data_dir, "hour_ranges")
    hours = range_hours(ranges)
    sums = hours.join(F.broadcast(per_hour), "hour").groupBy("range_name").agg(
        *[F.sum(c).alias(c) for c in ("units", "n_a", "n_b", "n_c")]
    )
    out = ranges.select("range_name", "range_set").join(sums, "range_name", "left")
    z = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("units", "n_a", "n_b", "n_c")]
    return out.select("range_name", "range_set", *z).withColumn("conversion_rate", safe_ratio("n_a", "units"))


CONVERSION_BY_CLOCK_PERIOD_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
t AS (SELECT r.range_name, u.group_type FROM units u JOIN hour_ranges r
      ON (CASE WHEN r.first_hour <= r.last_hour THEN u.cart_hour BETWEEN r.first_hour AND r.last_hour
               ELSE u.cart_hour >= r.first_hour OR u.cart_hour <= r.last_hour END)),
c AS (SELECT range_name, count(*) AS units, count(*) FILTER (WHERE group_type = 'A') AS n_a,
             count(*) FILTER (WHERE group_type = 'B') AS n_b, count(*) FILTER (WHERE group_type = 'C') AS n_c
      FROM t GROUP BY 1)
SELECT r.range_name, r.range_set, CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(n_a, 0) AS BIGINT) AS n_a,
       CAST(coalesce(n_b, 0) AS BIGINT) AS n_b, CAST(coalesce(n_c, 0) AS BIGINT) AS n_c,
       n_a / nullif(units, 0)::DOUBLE AS conversion_rate
FROM hour_ranges r LEFT JOIN c USING (range_name)"""
)


def cohort_peak_hours(spark: SparkSession, data_dir: str, width: int = 4) -> DataFrame:
    """Each cohort's busiest run of ``width`` consecutive cart hours, which may
    cross midnight (ties to the earliest start hour)."""
    if not 1 <= width <= 24:
        raise ValueError("width must be between 1 and 24")
    counts = _timed_units(spark, data_dir).groupBy("group_type", "cart_hour").agg(F.count(F.lit(1)).alias("n"))
    # Every hour count feeds the `width` runs that contain it.
    starts = counts.select(
        "group_type",
        "n",
        F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("_j"),
        "cart_hour",
    ).select("group_type", "n", F.pmod(F.col("cart_hour") - F.col("_j"), F.lit(24)).alias("start_hour"))
    runs = starts.groupBy("group_type", "start_hour").agg(F.sum("n").alias("n"))
    best = runs.groupBy("group_type").agg(F.min(F.struct((-F.col("n")).alias("neg"), "start_hour")).alias("_b"))
    totals = counts.groupBy("group_type").agg(F.sum("n").alias("_t"))
    out = best.join(totals, "group_type").select(
        "group_type",
        F.col("_b.start_hour").cast("int").alias("start_hour"),
        F.pmod(F.col("_b.start_hour") + width - 1, F.lit(24)).cast("int").alias("end_hour"),
        (-F.col("_b.neg")).alias("n"),
        "_t",
    )
    return out.select("group_type", "start_hour", "end_hour", "n", safe_ratio("n", "_t").alias("share"))


COHORT_PEAK_HOURS_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
s AS (SELECT CAST(range AS INTEGER) AS s FROM range(24)),
r AS (SELECT group_type, s, count(*) AS n FROM units, s WHERE (cart_hour - s + 24) % 24 < 4 GROUP BY 1, 2),
b AS (SELECT group_type, s, n, row_number() OVER (PARTITION BY group_type ORDER BY n DESC, s) AS rn FROM r),
t AS (SELECT group_type, count(*) AS tot FROM units GROUP BY 1)
SELECT group_type, s AS start_hour, CAST((s + 3) % 24 AS INTEGER) AS end_hour, CAST(n AS BIGINT) AS n, n / tot::DOUBLE AS share
FROM b JOIN t USING (group_type) WHERE rn = 1"""
)


def weekday_hour_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion of carted items by weekday (1 Monday to 7 Sunday) and hour of
    the earliest cart, to time re-engagement messages."""
    units = _timed_units(spark, data_dir).withColumn("weekday", (F.weekday("cart_time") + 1).cast("int"))
    counts = cohort_counts(units, "weekday", F.col("cart_hour").cast("int").alias("hour"))
    return counts.select("weekday", "hour", "units", "n_a", safe_ratio("n_a", "units").alias("conversion_rate"))


WEEKDAY_HOUR_CONVERSION_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """
SELECT CAST(isodow(cart_time) AS INTEGER) AS weekday, cart_hour AS hour, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE group_type = 'A') AS BIGINT) AS n_a,
       count(*) FILTER (WHERE group_type = 'A') / count(*)::DOUBLE AS conversion_rate
FROM units GROUP BY 1, 2"""
)
