"""Jobs that label carted items, sessions and user-months and summarise the
purchased (A), left (B) and removed (C) cohorts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartscope.functions.columns import safe_ratio
from cartscope.operators import cohorts as ops
from cartscope.operators.brands import with_share
from cartscope.operators.quantiles import exact_quantiles
from cartscope.plans.common import CLEAN_ROWS_SQL, ITEM_UNITS_SQL, load_clean, load_units, load_valid
from cartscope.session import checkpoint_dir
from cartscope.sources import storage
from cartscope.sources.tables import COHORT_SCHEMA, read_cohorts, write_cohorts, write_table


def converted_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carted items bought in the same session."""
    return ops.converted_carts(load_valid(spark, data_dir))


CONVERTED_CARTS_SQL = "WITH " + ITEM_UNITS_SQL + "\nSELECT user_id, user_session, product_id FROM units WHERE group_type = 'A'"


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carted items not bought in the same session, typed B (left) or C (removed)."""
    return ops.abandoned_carts(load_valid(spark, data_dir))


ABANDONED_CARTS_SQL = (
    "WITH " + ITEM_UNITS_SQL + "\nSELECT user_id, user_session, product_id, group_type AS lost_type FROM units WHERE group_type <> 'A'"
)


def session_ab_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way label of every carting session: converted or lost."""
    return ops.label_sessions_ab(load_valid(spark, data_dir))


SESSION_AB_LABELS_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """
SELECT user_id, user_session,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'converted' ELSE 'lost' END AS label
FROM clean WHERE user_session IS NOT NULL
GROUP BY user_id, user_session HAVING bool_or(event_type = 'cart')"""
)


def user_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-way label of each user's month on that whole month's behaviour."""
    return ops.label_user_months(load_valid(spark, data_dir))


USER_MONTH_LABELS_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """
SELECT user_id, CAST(date_trunc('month', event_time) AS DATE) AS month,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'A'
            WHEN bool_or(event_type = 'remove_from_cart') THEN 'C' ELSE 'B' END AS group_type
FROM clean GROUP BY 1, 2 HAVING bool_or(event_type = 'cart')"""
)


def grain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort sizes when carted items are judged per item, per session and per
    user-month, side by side."""
    events = load_valid(spark, data_dir)
    parts = []
    for grain in ("item", "session", "user_month"):
        units = ops.label_units(events, grain, "none")
        counts = ops.cohort_counts(units).select(F.lit(grain).alias("grain"), "*")
        parts.append(counts)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("grain", "units", "n_a", "n_b", "n_c", safe_ratio("n_a", "units").alias("conversion_rate"))


GRAIN_COMPARISON_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
g AS (
  SELECT 'item' AS grain,
         CASE WHEN bool_or(event_type = 'purchase') THEN 'A' WHEN bool_or(event_type = 'remove_from_cart') THEN 'C' ELSE 'B' END AS gt
  FROM clean WHERE user_session IS NOT NULL GROUP BY user_id, user_session, product_id HAVING bool_or(event_type = 'cart')
  UNION ALL
  SELECT 'session',
         CASE WHEN bool_or(event_type = 'purchase') THEN 'A' WHEN bool_or(event_type = 'remove_from_cart') THEN 'C' ELSE 'B' END
  FROM clean WHERE user_session IS NOT NULL GROUP BY user_id, user_session HAVING bool_or(event_type = 'cart')
  UNION ALL
  SELECT 'user_month',
         CASE WHEN bool_or(event_type = 'purchase') THEN 'A' WHEN bool_or(event_type = 'remove_from_cart') THEN 'C' ELSE 'B' END
  FROM clean GROUP BY user_id, date_trunc('month', event_time) HAVING bool_or(event_type = 'cart'))
SELECT grain, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE gt = 'A') AS BIGINT) AS n_a,
       CAST(count(*) FILTER (WHERE gt = 'B') AS BIGINT) AS n_b,
       CAST(count(*) FILTER (WHERE gt = 'C') AS BIGINT) AS n_c,
       count(*) FILTER (WHERE gt = 'A') / count(*)::DOUBLE AS conversion_rate
FROM g GROUP BY grain"""
)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the A, B and C cohorts of carted items with conversion,
    abandonment and removal rates."""
    return ops.cohort_summary(ops.label_units(load_valid(spark, data_dir), "item", "none"))


COHORT_SUMMARY_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """
SELECT CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE group_type = 'A') AS BIGINT) AS n_a,
       CAST(count(*) FILTER (WHERE group_type = 'B') AS BIGINT) AS n_b,
       CAST(count(*) FILTER (WHERE group_type = 'C') AS BIGINT) AS n_c,
       count(*) FILTER (WHERE group_type = 'A') / nullif(count(*), 0)::DOUBLE AS conversion_rate,
       count(*) FILTER (WHERE group_type <> 'A') / nullif(count(*), 0)::DOUBLE AS abandonment_rate,
       count(*) FILTER (WHERE group_type = 'C') / nullif(count(*), 0)::DOUBLE AS removal_rate
FROM units"""
)


def conversion_within_days(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Label carted items converted only when the same user buys the product
    within ``days`` days of carting, in any session; flag items whose window
    runs past the end of the log."""
    return ops.label_within_days(load_valid(spark, data_dir), days)


CONVERSION_WITHIN_DAYS_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
c AS (SELECT user_id, user_session, product_id, event_time AS c FROM clean WHERE event_type = 'cart' AND user_session IS NOT NULL),
p AS (SELECT DISTINCT user_id, product_id, event_time AS p FROM clean WHERE event_type = 'purchase'),
last AS (SELECT max(event_time) AS t FROM clean)
SELECT user_id, user_session, product_id,
       CASE WHEN bool_or(EXISTS (SELECT 1 FROM p WHERE p.user_id = c.user_id AND p.product_id = c.product_id
                                 AND p.p BETWEEN c.c AND c.c + INTERVAL 7 DAY)) THEN 'converted' ELSE 'lost' END AS label,
       min(c) + INTERVAL 7 DAY > (SELECT t FROM last) AS censored
FROM c GROUP BY 1, 2, 3"""
)


def _output_path(spark: SparkSession, name: str) -> str:
    return storage.join(checkpoint_dir(spark), name, uuid.uuid4().hex)


def cohort_table_build(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean the log, label every carted item A, B or C, save the deduplicated
    cohort table as Parquet under ``out_path`` (by default a fresh folder in
    the shared checkpoint folder) and return the table read back from disk."""
    path = out_path or _output_path(spark, "cohort_table")
    write_cohorts(ops.cohort_table(load_clean(spark, data_dir)), path)
    return read_cohorts(spark, path)


COHORT_TABLE_BUILD_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """
SELECT cart_time AS event_time, 'cart' AS event_type, product_id, category_id, category_code, brand,
       price, user_id, user_session, group_type
FROM units"""
)


def cohort_table_build_by_date(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the cohort table like :func:`cohort_table_build`, but save it
    partitioned by ``cart_date`` (the date of each item's earliest cart), so
    drill-downs into a day or a range of days read only those folders.

    Rows are spread over writers with a rebalance on the date: adaptive
    execution splits a date that holds many rows into several files and packs
    quiet dates together, instead of one task per date or every task writing
    a small file into every date. Returns the table read back, with the
    partition column.
    """
    path = out_path or _output_path(spark, "cohort_table_by_date")
    units = ops.cohort_table(load_clean(spark, data_dir)).select(*[f.name for f in COHORT_SCHEMA.fields])
    dated = units.withColumn("cart_date", F.to_date("event_time")).hint("rebalance", "cart_date")
    write_table(dated, path, partition_by=["cart_date"])
    return read_cohorts_by_date(spark, path)


def read_cohorts_by_date(spark: SparkSession, path: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Read a date-partitioned cohort table, optionally only the cart dates in
    ``[start, end]`` (inclusive ISO dates); the date filter prunes folders."""
    table = spark.read.parquet(path)
    if start is not None:
        table = table.where(F.col("cart_date") >= F.lit(start).cast("date"))
    if end is not None:
        table = table.where(F.col("cart_date") <= F.lit(end).cast("date"))
    return table.select(*[f.name for f in COHORT_SCHEMA.fields], "cart_date")


COHORT_TABLE_BUILD_BY_DATE_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """
SELECT cart_time AS event_time, 'cart' AS event_type, product_id, category_id, category_code, brand,
       price, user_id, user_session, group_type, CAST(cart_time AS DATE) AS cart_date
FROM units"""
)


def user_cart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopper: carted items bought, left and removed, carting sessions, and
    the first and last cart time (carts without a session count for times)."""
    events = load_valid(spark, data_dir)
    carts = events.where(F.col("event_type") == "cart").groupBy("user_id").agg(
        F.count_distinct("user_session").alias("sessions"),
        F.min("event_time").alias("first_cart"),
        F.max("event_time").alias("last_cart"),
    )
    per_user = ops.cohort_counts(ops.label_units(events, "item", "none"), "user_id")
    out = carts.join(per_user, "user_id", "left")
    return out.select(
        "user_id",
        F.coalesce("units", F.lit(0)).alias("units"),
        F.coalesce("n_a", F.lit(0)).alias("n_a"),
        F.coalesce("n_b", F.lit(0)).alias("n_b"),
        F.coalesce("n_c", F.lit(0)).alias("n_c"),
        "sessions",
        "first_cart",
        "last_cart",
    )


USER_CART_HISTORY_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
cu AS (SELECT user_id, CAST(count(DISTINCT user_session) AS BIGINT) AS sessions, min(event_time) AS first_cart,
              max(event_time) AS last_cart FROM clean WHERE event_type = 'cart' GROUP BY user_id),
uu AS (SELECT user_id, count(*) AS units, count(*) FILTER (WHERE group_type = 'A') AS n_a,
              count(*) FILTER (WHERE group_type = 'B') AS n_b, count(*) FILTER (WHERE group_type = 'C') AS n_c
       FROM units GROUP BY user_id)
SELECT cu.user_id, CAST(coalesce(units, 0) AS BIGINT) AS units, CAST(coalesce(n_a, 0) AS BIGINT) AS n_a,
       CAST(coalesce(n_b, 0) AS BIGINT) AS n_b, CAST(coalesce(n_c, 0) AS BIGINT) AS n_c, sessions, first_cart, last_cart
FROM cu LEFT JOIN uu USING (user_id)"""
)


def repeat_cart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct cart rows carted items have, per cohort: the number of
    items with each repeat count and their share of the cohort."""
    events = load_clean(spark, data_dir)
    units = ops.label_units(events, "item", "none")
    reps = (
        events.where((F.col("event_type") == "cart") & F.col("user_session").isNotNull())
        .groupBy(*ops.GRAINS["item"])
        .agg(F.count(F.lit(1)).alias("cart_rows"))
    )
    counts = units.join(reps, ops.GRAINS["item"]).groupBy("group_type", "cart_rows").agg(F.count(F.lit(1)).alias("units"))
    return with_share(counts, "units", ["group_type"]).select("group_type", "cart_rows", "units", "share")


REPEAT_CART_COUNTS_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
r AS (SELECT user_id, user_session, product_id, count(*) AS cart_rows FROM clean
      WHERE event_type = 'cart' AND user_session IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT group_type, CAST(cart_rows AS BIGINT) AS cart_rows, CAST(count(*) AS BIGINT) AS units
      FROM units JOIN r USING (user_id, user_session, product_id) GROUP BY 1, 2)
SELECT group_type, cart_rows, units, units / sum(units) OVER (PARTITION BY group_type)::DOUBLE AS share FROM c"""
)


def cohort_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A, B and C side by side (all three, even when empty): size, share, mean
    and median unit price, and the share carted in the morning (8-11) and in
    the evening (18-21)."""
    units = load_units(spark, data_dir).withColumn("price_d", F.col("price").cast("double"))
    h = F.col("cart_hour")
    stats = units.groupBy("group_type").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg("price_d").alias("mean_price"),
        F.avg(h.between(8, 11).cast("double")).alias("morning_share"),
        F.avg(h.between(18, 21).cast("double")).alias("evening_share"),
    )
    med = exact_quantiles(units, "price_d", ["group_type"], [0.5]).select("group_type", F.col("q_0").alias("median_price"))
    letters = spark.createDataFrame([("A",), ("B",), ("C",)], "group_type string")
    out = F.broadcast(letters).join(stats.join(med, "group_type", "left"), "group_type", "left")
    out = with_share(out, "units", []).withColumn("units", F.coalesce("units", F.lit(0)))
    return out.select("group_type", "units", "share", "mean_price", "median_price", "morning_share", "evening_share")


COHORT_PROFILE_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
g AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) t(group_type)),
s AS (SELECT group_type, count(*) AS units, avg(price::DOUBLE) AS mean_price, median(price::DOUBLE) AS median_price,
             avg(CASE WHEN cart_hour BETWEEN 8 AND 11 THEN 1.0 ELSE 0.0 END) AS morning_share,
             avg(CASE WHEN cart_hour BETWEEN 18 AND 21 THEN 1.0 ELSE 0.0 END) AS evening_share
      FROM units GROUP BY group_type)
SELECT g.group_type, CAST(coalesce(units, 0) AS BIGINT) AS units,
       units / sum(units) OVER ()::DOUBLE AS share,
       mean_price, median_price, morning_share, evening_share
FROM g LEFT JOIN s USING (group_type)"""
)


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion and removal rate of carted items per category id (missing
    category as its own row)."""
    counts = ops.cohort_counts(load_units(spark, data_dir), "category_id")
    return counts.select(
        "category_id",
        "units",
        "n_a",
        "n_c",
        safe_ratio("n_a", "units").alias("conversion_rate"),
        safe_ratio("n_c", "units").alias("removal_rate"),
    )


CATEGORY_CONVERSION_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """
SELECT category_id, CAST(count(*) AS BIGINT) AS units,
       CAST(count(*) FILTER (WHERE group_type = 'A') AS BIGINT) AS n_a,
       CAST(count(*) FILTER (WHERE group_type = 'C') AS BIGINT) AS n_c,
       count(*) FILTER (WHERE group_type = 'A') / count(*)::DOUBLE AS conversion_rate,
       count(*) FILTER (WHERE group_type = 'C') / count(*)::DOUBLE AS removal_rate
FROM units GROUP BY category_id"""
)


def category_mix(spark: SparkSession, data_dir: str, level: str = "category_id") -> DataFrame:
    """Counts and shares of categories (by ``level``: category_id or
    category_code) within each brand and cohort; a missing category is its own
    value."""
    if level not in ("category_id", "category_code"):
        raise ValueError("level must be category_id or category_code")
    units = load_units(spark, data_dir).withColumn("category", F.col(level).cast("string"))
    counts = units.groupBy("brand", "group_type", "category").agg(F.count(F.lit(1)).alias("n"))
    totals = units.groupBy("brand", "group_type").agg(F.count(F.lit(1)).alias("_t"))
    return counts.join(totals, ["brand", "group_type"]).select(
        "brand", "group_type", "category", "n", safe_ratio("n", "_t").alias("share")
    )


CATEGORY_MIX_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
c AS (SELECT brand, group_type, CAST(category_id AS VARCHAR) AS category, CAST(count(*) AS BIGINT) AS n
      FROM units GROUP BY 1, 2, 3)
SELECT brand, group_type, category, n, n / sum(n) OVER (PARTITION BY brand, group_type)::DOUBLE AS share FROM c"""
)


def product_abandonment_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` products with the most carted-and-not-bought items (ties by
    product id), with their loss rate."""
    counts = ops.cohort_counts(ops.label_units(load_valid(spark, data_dir), "item", "none"), "product_id")
    lost = counts.select("product_id", (F.col("n_b") + F.col("n_c")).alias("lost"), "units")
    top = lost.orderBy(F.desc("lost"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("lost"), F.asc("product_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "product_id",
        "lost",
        "units",
        safe_ratio("lost", "units").alias("loss_rate"),
    )


PRODUCT_ABANDONMENT_RANKING_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
c AS (SELECT product_id, CAST(count(*) FILTER (WHERE group_type <> 'A') AS BIGINT) AS lost,
             CAST(count(*) AS BIGINT) AS units FROM units GROUP BY product_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY lost DESC, product_id) AS INTEGER) AS rank, product_id, lost, units,
             lost / units::DOUBLE AS loss_rate FROM c)
SELECT * FROM r WHERE rank <= 20"""
)


def cross_session_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """For left (B) and removed (C) items: how many were bought later by the
    same user in another session, and the median hours until that purchase.

    For each lost item with earliest cart c, the earliest purchase of the same
    user and product at or after c in a different session is found without
    pairing carts with purchases: purchases of a (user, product) are scanned in
    time order and grouped into runs of one session; the first purchase at or
    after c is taken, and if it is in the item's own session the first purchase
    of the next run (necessarily another session) is taken instead.
    """
    events = load_valid(spark, data_dir)
    units = ops.item_units(events).where(F.col("group_type") != "A")
    key = ["user_id", "product_id"]
    buys = (
        events.where((F.col("event_type") == "purchase") & F.col("user_session").isNotNull())
        .select(*key, F.col("user_session").alias("s"), F.col("event_time").alias("t"))
        .distinct()
    )
    w = Window.partitionBy(*key).orderBy("t", "s")
    starts = buys.withColumn("_start", F.coalesce(F.lag("s").over(w) != F.col("s"), F.lit(True)))
    # Running minima from the latest row backwards cost one step per row.
    back = Window.partitionBy(*key).orderBy(F.desc("t"), F.desc("s")).rowsBetween(Window.unboundedPreceding, -1)
    nxt = F.min(F.when(F.col("_start"), F.col("t"))).over(back)
    buys = starts.withColumn("next_other", nxt)
    timeline = buys.select(*key, "t", F.lit(1).alias("_kind"), "s", F.lit(None).cast("string").alias("unit_session"),
                           F.struct("t", "s", "next_other").alias("_buy")).unionByName(
        units.select(*key, F.col("cart_time").alias("t"), F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("s"),
                     F.col("user_session").alias("unit_session"),
                     F.lit(None).cast("struct<t:timestamp_ntz,s:string,next_other:timestamp_ntz>").alias("_buy"))
    )
    w2 = Window.partitionBy(*key).orderBy(F.desc("t"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, 0)
    found = timeline.withColumn("_first", F.min("_buy").over(w2)).where(F.col("_kind") == 0)
    later = F.when(F.col("_first.s") != F.col("unit_session"), F.col("_first.t")).otherwise(F.col("_first.next_other"))
    found = found.select(*key, F.col("unit_session").alias("user_session"), later.alias("p"))
    per_unit = units.join(found, ["user_id", "product_id", "user_session"], "left").withColumn(
        "hours", (F.unix_micros(F.col("p").cast("timestamp")) - F.unix_micros(F.col("cart_time").cast("timestamp"))) / 3.6e9
    )
    counts = per_unit.groupBy("group_type").agg(
        F.count(F.lit(1)).alias("units"), F.count("p").alias("bought_later")
    )
    med = exact_quantiles(per_unit, "hours", ["group_type"], [0.5]).select("group_type", F.col("q_0").alias("median_hours"))
    return counts.join(med, "group_type", "left").select(
        "group_type", "units", "bought_later", safe_ratio("bought_later", "units").alias("share"), "median_hours"
    )


CROSS_SESSION_PURCHASES_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
p AS (SELECT DISTINCT user_id, product_id, user_session, event_time AS t FROM clean
      WHERE event_type = 'purchase' AND user_session IS NOT NULL),
l AS (SELECT u.group_type, u.user_id, u.user_session, u.product_id, u.cart_time,
             (SELECT min(t) FROM p WHERE p.user_id = u.user_id AND p.product_id = u.product_id
                AND p.user_session <> u.user_session AND p.t >= u.cart_time) AS later
      FROM units u WHERE group_type <> 'A')
SELECT group_type, CAST(count(*) AS BIGINT) AS units, CAST(count(later) AS BIGINT) AS bought_later,
       count(later) / count(*)::DOUBLE AS share,
       median(epoch_us(later) / 3.6e9 - epoch_us(cart_time) / 3.6e9) AS median_hours
FROM l GROUP BY group_type"""
)


def _delay_summary(units: DataFrame, events: DataFrame, cohort: str, event_type: str) -> DataFrame:
    """Seconds from each item's earliest cart to its earliest ``event_type`` row
    at or after it, summarised as count, mean, median, 90th percentile and max."""
    key = ops.GRAINS["item"]
    chosen = units.where(F.col("group_type") == cohort).select(*key, "cart_time")
    rows = events.where(F.col("event_type") == event_type).select(*key, F.col("event_time").alias("t"))
    delays = (
        chosen.join(rows, key)
        .where(F.col("t") >= F.col("cart_time"))
        .groupBy(*key)
        .agg(F.min("t").alias("t"), F.first("cart_time").alias("cart_time"))
        .select(
            ((F.unix_micros(F.col("t").cast("timestamp")) - F.unix_micros(F.col("cart_time").cast("timestamp"))) / 1e6).alias("d")
        )
    )
    agg = delays.agg(F.count(F.lit(1)).alias("units"), F.avg("d").alias("mean_s"), F.max("d").alias("max_s"))
    qs = exact_quantiles(delays, "d", [], [0.5, 0.9]).select(F.struct("q_0", "q_1")).scalar()
    return agg.select("units", "mean_s", qs["q_0"].alias("median_s"), qs["q_1"].alias("p90_s"), "max_s")


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-to-purchase delay of bought items in seconds: count, mean, median,
    90th percentile and maximum."""
    events = load_valid(spark, data_dir)
    return _delay_summary(ops.label_units(events, "item", "time"), events, "A", "purchase")


def time_to_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cart-to-removal delay of removed items in seconds: count, mean, median,
    90th percentile and maximum."""
    events = load_valid(spark, data_dir)
    return _delay_summary(ops.label_units(events, "item", "time"), events, "C", "remove_from_cart")


def _delay_sql(cohort: str, event_type: str) -> str:
    return (
        "WITH "
        + ITEM_UNITS_SQL
        + f""",
d AS (SELECT (epoch_us(min(c.event_time)) - epoch_us(min(u.cart_time))) / 1e6 AS d
      FROM units u JOIN clean c USING (user_id, user_session, product_id)
      WHERE u.group_type = '{cohort}' AND c.event_type = '{event_type}' AND c.event_time >= u.cart_time
      GROUP BY user_id, user_session, product_id)
SELECT CAST(count(*) AS BIGINT) AS units, avg(d) AS mean_s, quantile_cont(d, 0.5) AS median_s,
       quantile_cont(d, 0.9) AS p90_s, max(d) AS max_s FROM d"""
    )


TIME_TO_PURCHASE_SQL = _delay_sql("A", "purchase")
TIME_TO_REMOVAL_SQL = _delay_sql("C", "remove_from_cart")
