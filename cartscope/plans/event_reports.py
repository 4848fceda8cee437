"""Jobs over the event log itself: cleaning, slicing, sampling, profiling and
the view -> cart -> purchase funnel."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartscope.functions.columns import EVENT_TYPES, clean_brand, event_hour, safe_ratio
from cartscope.operators.cleaning import in_period, tag_hour_ranges
from cartscope.plans.common import CLEAN_ROWS_SQL, load_clean, load_valid, raw_events
from cartscope.session import checkpoint_dir
from cartscope.sources import storage
from cartscope.sources.tables import EVENT_COLUMNS, read_table, write_table

FUNNEL_STAGES = ("view", "cart", "purchase")


def event_cleaning(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Drop invalid rows (unknown or mis-spelled behaviours, missing time,
    product, user or price, negative prices) and exact repeats, write the
    cleaned log as a Parquet table under ``out_path`` (by default a fresh folder
    in the shared checkpoint folder) and return it read back."""
    path = out_path or storage.join(checkpoint_dir(spark), "clean_events", uuid.uuid4().hex)
    write_table(load_clean(spark, data_dir), path)
    return spark.read.parquet(path).select(*EVENT_COLUMNS)


EVENT_CLEANING_SQL = "WITH " + CLEAN_ROWS_SQL + "\nSELECT * FROM clean"


def events_in_period(
    spark: SparkSession, data_dir: str, start: str = "2019-12-01 00:00:00", end: str = "2020-01-01 00:00:00"
) -> DataFrame:
    """Raw event rows with ``start <= event_time < end`` (December 2019 by default)."""
    return in_period(raw_events(spark, data_dir), start, end)


EVENTS_IN_PERIOD_SQL = """
SELECT * FROM shop_events
WHERE event_time >= TIMESTAMP '2019-12-01 00:00:00' AND event_time < TIMESTAMP '2020-01-01 00:00:00'"""


def events_in_hour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event rows tagged with every named hour range of the hour-range
    table that contains their hour (ranges may wrap midnight)."""
    return tag_hour_ranges(raw_events(spark, data_dir), read_table(spark, data_dir, "hour_ranges"))


EVENTS_IN_HOUR_RANGE_SQL = """
SELECT r.range_name, e.* FROM shop_events e JOIN hour_ranges r
ON (CASE WHEN r.first_hour <= r.last_hour THEN hour(e.event_time) BETWEEN r.first_hour AND r.last_hour
         ELSE hour(e.event_time) >= r.first_hour OR hour(e.event_time) <= r.last_hour END)"""


def event_sample(spark: SparkSession, data_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` distinct clean rows for exploration.

    Each row gets a seeded hash of its own values and the ``n`` smallest are
    kept, so the draw does not depend on row order or partitioning and every
    row is equally likely to be chosen. Only hashes in a low part of their range
    are sorted: as many as hold some 2 * n + 1000 rows, of which fewer than ``n``
    never turn up, so the last sort gets about that many rows from any log.
    """
    clean = load_clean(spark, data_dir)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in EVENT_COLUMNS])
    place = h.cast("double") / 2.0**64 + 0.5
    low = clean.where(place * clean.agg(F.count("*")).scalar() <= 2 * n + 1000)
    return low.orderBy(h, *EVENT_COLUMNS).limit(n).select(*EVENT_COLUMNS)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clean row counts, time span, and distinct users, sessions and
    products of the clean log."""
    # Each figure is its own aggregate read as a scalar: Parquet then reads
    # only the column a figure needs, and each distinct count is a distinct
    # (combined map-side) followed by a count, where several distinct counts
    # in one aggregate would copy every row once per counted column. Only the
    # row count needs the full-row dedup; spans and distinct keys are the same
    # on the valid rows.
    valid = load_valid(spark, data_dir)

    def scalar(df: DataFrame, value):
        return df.agg(value).scalar()

    def distinct_count(name: str):
        return scalar(valid.where(F.col(name).isNotNull()).select(name).distinct(), F.count(F.lit(1)))

    return valid.agg(F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")).select(
        scalar(raw_events(spark, data_dir), F.count(F.lit(1))).alias("raw_rows"),
        scalar(load_clean(spark, data_dir), F.count(F.lit(1))).alias("clean_rows"),
        "first_time",
        "last_time",
        distinct_count("user_id").alias("users"),
        distinct_count("user_session").alias("sessions"),
        distinct_count("product_id").alias("products"),
    )


DATASET_PROFILE_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM shop_events) AS raw_rows, CAST(count(*) AS BIGINT) AS clean_rows,
       min(event_time) AS first_time, max(event_time) AS last_time,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT user_session) AS BIGINT) AS sessions,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM clean"""
)


def _type_grid(spark: SparkSession, types=EVENT_TYPES) -> DataFrame:
    return F.broadcast(spark.createDataFrame([(t, i) for i, t in enumerate(types)], "event_type string, _ord int"))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per behaviour (all four listed, zero when absent) and their share."""
    counts = load_clean(spark, data_dir).groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))
    grid = _type_grid(spark).join(counts, "event_type", "left").select(
        "event_type", F.coalesce("events", F.lit(0)).alias("events")
    )
    total = grid.agg(F.sum("events")).scalar()
    return grid.select("event_type", "events", safe_ratio("events", total).alias("share"))


EVENT_TYPE_COUNTS_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
t AS (SELECT * FROM (VALUES ('view'), ('cart'), ('remove_from_cart'), ('purchase')) v(event_type)),
c AS (SELECT event_type, count(*) AS n FROM clean GROUP BY 1)
SELECT t.event_type, CAST(coalesce(n, 0) AS BIGINT) AS events,
       coalesce(n, 0) / nullif(sum(coalesce(n, 0)) OVER (), 0)::DOUBLE AS share
FROM t LEFT JOIN c USING (event_type)"""
)


def cart_purchase_event_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase events per cart event (an event ratio that may exceed 1, not a
    share of shoppers), also as a percentage."""
    t = F.col("event_type")
    counts = load_clean(spark, data_dir).agg(
        F.count_if(t == "cart").alias("carts"), F.count_if(t == "purchase").alias("purchases")
    )
    ratio = safe_ratio("purchases", "carts")
    return counts.select("carts", "purchases", ratio.alias("ratio"), F.round(F.lit(100.0) * ratio, 2).alias("pct"))


CART_PURCHASE_EVENT_RATIO_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
c AS (SELECT CAST(count(*) FILTER (WHERE event_type = 'cart') AS BIGINT) AS carts,
             CAST(count(*) FILTER (WHERE event_type = 'purchase') AS BIGINT) AS purchases FROM clean)
SELECT carts, purchases, purchases / nullif(carts, 0)::DOUBLE AS ratio,
       round(100.0 * purchases / nullif(carts, 0)::DOUBLE, 2) AS pct FROM c"""
)


def _stage_rows(one_row: DataFrame, levels: list[str], values: dict) -> DataFrame:
    """Turn one wide row into (level, stage, n) rows."""
    items = [
        F.struct(F.lit(level).alias("level"), F.lit(stage).alias("stage"), F.lit(j).alias("_j"), values[(level, stage)].alias("n"))
        for level in levels
        for j, stage in enumerate(FUNNEL_STAGES)
    ]
    return one_row.select(F.inline(F.array(*items)))


def _with_rates(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add step rate (over the previous stage) and overall rate (over view).

    ``rows`` holds levels x 3 stages per ``by`` group, so a window per group
    and level reads the previous and first stage; a self-join would instead
    re-run the whole aggregation below it once per side.
    """
    by_stage = Window.partitionBy(*by, "level").orderBy("_j")
    out = rows.withColumn("_prev", F.lag("n").over(by_stage)).withColumn("_view", F.first("n").over(by_stage))
    return out.withColumn("step_rate", safe_ratio("n", "_prev")).withColumn("overall_rate", safe_ratio("n", "_view"))


def _funnel_counts(clean: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(*by, stage, level, n): events, distinct sessions and distinct users per
    stage, within each ``by`` group.

    Each row is keyed three ways (the event level under one constant key), so
    a single two-step aggregation yields all nine counts; the first step
    combines map-side, which keeps the constant event key and a hot session
    or user from landing whole in one task. Six separate distinct counts
    would instead copy every row seven times.
    """
    keys = F.array(
        F.struct(F.lit("event").alias("level"), F.lit("").alias("key")),
        F.struct(F.lit("session").alias("level"), F.col("user_session").alias("key")),
        F.struct(F.lit("user").alias("level"), F.col("user_id").cast("string").alias("key")),
    )
    keyed = clean.where(F.col("event_type").isin(*FUNNEL_STAGES)).select(
        *by, F.col("event_type").alias("stage"), F.inline(keys)
    )
    per_key = keyed.groupBy(*by, "stage", "level", "key").agg(F.count(F.lit(1)).alias("rows"))
    n = F.when(F.col("level") == "event", F.col("rows")).when(F.col("key").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return per_key.groupBy(*by, "stage", "level").agg(F.sum(n).cast("bigint").alias("n"))


def _flag_biggest_drop(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Blank the view stage's step rate and flag the stage that loses the
    largest share: the smaller step rate of cart and purchase, ties to cart;
    a NULL rate never wins."""
    step = F.col("step_rate")
    group = Window.partitionBy(*by, "level")
    cart_rate = F.max(F.when(F.col("stage") == "cart", step)).over(group)
    buy_rate = F.max(F.when(F.col("stage") == "purchase", step)).over(group)
    cart_wins = cart_rate.isNotNull() & (buy_rate.isNull() | (cart_rate <= buy_rate))
    buy_wins = buy_rate.isNotNull() & (cart_rate.isNull() | (buy_rate < cart_rate))
    flag = (
        F.when(F.col("stage") == "cart", cart_wins).when(F.col("stage") == "purchase", buy_wins).otherwise(F.lit(False))
    )
    step_rate = F.when(F.col("stage") == "view", F.lit(None).cast("double")).otherwise(step)
    return rows.select(*by, "level", "stage", "n", step_rate.alias("step_rate"), "overall_rate", flag.alias("biggest_drop"))


def funnel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The view, cart, purchase funnel counted by events, sessions and users
    (stages independent), with step and overall rates and the step that loses
    the largest share flagged."""
    counts = _funnel_counts(load_clean(spark, data_dir))
    aggs = {}
    cols = []
    for stage in FUNNEL_STAGES:
        for level in ("event", "session", "user"):
            hit = (F.col("stage") == stage) & (F.col("level") == level)
            cols.append(F.coalesce(F.max(F.when(hit, F.col("n"))), F.lit(0).cast("bigint")).alias(f"{level}_{stage}"))
            aggs[(level, stage)] = F.col(f"{level}_{stage}")
    wide = counts.agg(*cols)
    return _flag_biggest_drop(_with_rates(_stage_rows(wide, ["event", "session", "user"], aggs)))


FUNNEL_REPORT_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
s AS (SELECT * FROM (VALUES ('view', 0), ('cart', 1), ('purchase', 2)) v(stage, j)),
n AS (
  SELECT 'event' AS level, stage, j, (SELECT count(*) FROM clean WHERE event_type = stage) AS n FROM s
  UNION ALL SELECT 'session', stage, j, (SELECT count(DISTINCT user_session) FROM clean WHERE event_type = stage) FROM s
  UNION ALL SELECT 'user', stage, j, (SELECT count(DISTINCT user_id) FROM clean WHERE event_type = stage) FROM s),
r AS (SELECT level, stage, j, n,
             CASE WHEN j = 0 THEN NULL ELSE n / nullif(lag(n) OVER (PARTITION BY level ORDER BY j), 0)::DOUBLE END AS step_rate,
             n / nullif(first_value(n) OVER (PARTITION BY level ORDER BY j), 0)::DOUBLE AS overall_rate FROM n),
w AS (SELECT level, max(step_rate) FILTER (WHERE stage = 'cart') AS cr, max(step_rate) FILTER (WHERE stage = 'purchase') AS pr
      FROM r GROUP BY level)
SELECT level, stage, CAST(n AS BIGINT) AS n, step_rate, overall_rate,
       CASE WHEN stage = 'cart' THEN coalesce(cr IS NOT NULL AND (pr IS NULL OR cr <= pr), false)
            WHEN stage = 'purchase' THEN coalesce(pr IS NOT NULL AND (cr IS NULL OR pr < cr), false)
            ELSE false END AS biggest_drop
FROM r JOIN w USING (level)"""
)


def funnel_dropoff_by_daypart(spark: SparkSession, data_dir: str, range_set: str = "daypart") -> DataFrame:
    """The view, cart, purchase funnel within each named hour range of
    ``range_set`` (by default the morning and evening dayparts): events,
    distinct sessions and distinct users per stage among the clean rows whose
    hour falls in the range, with step and overall rates and the losing step
    flagged, so the two dayparts' drop-offs can be compared stage by stage.

    Every range of the set is listed with all three stages and levels (zero
    when it has no rows). Rows are tagged with their range by a broadcast
    equi-join on the hour, so tagging adds no shuffle; a session spanning two
    ranges counts once in each.
    """
    ranges = read_table(spark, data_dir, "hour_ranges").where(F.col("range_set") == range_set)
    tagged = tag_hour_ranges(load_clean(spark, data_dir), ranges).withColumnRenamed("range_name", "daypart")
    counts = _funnel_counts(tagged, ["daypart"])
    cells = F.array(
        *[
            F.struct(F.lit(level).alias("level"), F.lit(stage).alias("stage"), F.lit(j).alias("_j"))
            for level in ("event", "session", "user")
            for j, stage in enumerate(FUNNEL_STAGES)
        ]
    )
    grid = ranges.select(F.col("range_name").alias("daypart")).distinct().select("daypart", F.inline(cells))
    rows = grid.join(counts, ["daypart", "level", "stage"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint")))
    return _flag_biggest_drop(_with_rates(rows, ["daypart"]), ["daypart"])


# DuckDB: the funnel per daypart; distinct counts written out per stage.
FUNNEL_DROPOFF_BY_DAYPART_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
d AS (SELECT DISTINCT range_name AS daypart, first_hour, last_hour FROM hour_ranges WHERE range_set = 'daypart'),
t AS (SELECT d.daypart, c.* FROM clean c JOIN d
      ON (CASE WHEN d.first_hour <= d.last_hour THEN hour(c.event_time) BETWEEN d.first_hour AND d.last_hour
               ELSE hour(c.event_time) >= d.first_hour OR hour(c.event_time) <= d.last_hour END)
      WHERE c.event_type IN ('view', 'cart', 'purchase')),
s AS (SELECT * FROM (VALUES ('view', 0), ('cart', 1), ('purchase', 2)) v(stage, j)),
l AS (SELECT * FROM (VALUES ('event'), ('session'), ('user')) v(level)),
g AS (SELECT DISTINCT daypart, level, stage, j FROM d, l, s),
c AS (SELECT daypart, event_type AS stage, count(*) AS e, count(DISTINCT user_session) AS ss,
             count(DISTINCT user_id) AS u FROM t GROUP BY 1, 2),
n AS (SELECT g.daypart, g.level, g.stage, g.j,
             coalesce(CASE g.level WHEN 'event' THEN c.e WHEN 'session' THEN c.ss ELSE c.u END, 0) AS n
      FROM g LEFT JOIN c ON g.daypart = c.daypart AND g.stage = c.stage),
r AS (SELECT daypart, level, stage, j, n,
             CASE WHEN j = 0 THEN NULL
                  ELSE n / nullif(lag(n) OVER (PARTITION BY daypart, level ORDER BY j), 0)::DOUBLE END AS step_rate,
             n / nullif(first_value(n) OVER (PARTITION BY daypart, level ORDER BY j), 0)::DOUBLE AS overall_rate FROM n),
w AS (SELECT daypart, level, max(step_rate) FILTER (WHERE stage = 'cart') AS cr,
             max(step_rate) FILTER (WHERE stage = 'purchase') AS pr FROM r GROUP BY 1, 2)
SELECT daypart, level, stage, CAST(n AS BIGINT) AS n, step_rate, overall_rate,
       CASE WHEN stage = 'cart' THEN coalesce(cr IS NOT NULL AND (pr IS NULL OR cr <= pr), false)
            WHEN stage = 'purchase' THEN coalesce(pr IS NOT NULL AND (cr IS NULL OR pr < cr), false)
            ELSE false END AS biggest_drop
FROM r JOIN w USING (daypart, level)"""
)


def nested_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and users reaching each stage having reached every earlier one
    (time order ignored), with the rate over the previous stage."""
    # Reaching a stage is an existence flag, which repeated rows cannot
    # change, so this reads the valid rows without the full-row dedup.
    t = F.col("event_type")
    per_session = load_valid(spark, data_dir).groupBy("user_id", "user_session").agg(
        F.bool_or(t == "view").alias("_v"), F.bool_or(t == "cart").alias("_c"), F.bool_or(t == "purchase").alias("_p")
    )
    # A user's flags roll up from their sessions (a missing session included).
    per_user = per_session.groupBy("user_id").agg(
        F.bool_or("_v").alias("_v"), F.bool_or("_c").alias("_c"), F.bool_or("_p").alias("_p")
    )
    values = {(lv, st): F.col(f"{lv}_{st}") for lv in ("session", "user") for st in FUNNEL_STAGES}
    parts = []
    for level, per in (("session", per_session.where(F.col("user_session").isNotNull())), ("user", per_user)):
        wide = per.agg(
            F.count_if("_v").alias(f"{level}_view"),
            F.count_if(F.col("_v") & F.col("_c")).alias(f"{level}_cart"),
            F.count_if(F.col("_v") & F.col("_c") & F.col("_p")).alias(f"{level}_purchase"),
        )
        parts.append(_stage_rows(wide, [level], values))
    rows = _with_rates(parts[0].unionByName(parts[1]))
    rate = F.when(F.col("stage") == "view", F.lit(None).cast("double")).otherwise(F.col("step_rate"))
    return rows.select("level", "stage", "n", rate.alias("rate"))


NESTED_FUNNEL_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
k AS (SELECT 'session' AS level, bool_or(event_type = 'view') v, bool_or(event_type = 'cart') c, bool_or(event_type = 'purchase') p
      FROM clean WHERE user_session IS NOT NULL GROUP BY user_id, user_session
      UNION ALL SELECT 'user', bool_or(event_type = 'view'), bool_or(event_type = 'cart'), bool_or(event_type = 'purchase')
      FROM clean GROUP BY user_id),
n AS (SELECT level, 'view' AS stage, 0 AS j, count(*) FILTER (WHERE v) AS n FROM k GROUP BY level
      UNION ALL SELECT level, 'cart', 1, count(*) FILTER (WHERE v AND c) FROM k GROUP BY level
      UNION ALL SELECT level, 'purchase', 2, count(*) FILTER (WHERE v AND c AND p) FROM k GROUP BY level)
SELECT level, stage, CAST(n AS BIGINT) AS n,
       CASE WHEN j = 0 THEN NULL ELSE n / nullif(lag(n) OVER (PARTITION BY level ORDER BY j), 0)::DOUBLE END AS rate
FROM n"""
)


def funnel_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brand (missing as ``Unknown Brand``): sessions that view, cart and buy
    it, counted independently, with view-to-cart and cart-to-purchase rates."""
    clean = load_clean(spark, data_dir).withColumn("brand", clean_brand("brand"))
    # Other rows are kept as one row of nulls per brand, so that brands without any counted session are listed too.
    counted = F.col("user_session").isNotNull() & F.col("event_type").isin(*FUNNEL_STAGES)
    touches = clean.select("brand", *[F.when(counted, F.col(c)).alias(c) for c in ("event_type", "user_id", "user_session")]).distinct()
    t = F.col("event_type")
    out = touches.groupBy("brand").agg(
        F.count_if(t == "view").alias("view_sessions"),
        F.count_if(t == "cart").alias("cart_sessions"),
        F.count_if(t == "purchase").alias("purchase_sessions"),
    )
    return out.select(
        "*",
        safe_ratio("cart_sessions", "view_sessions").alias("view_to_cart"),
        safe_ratio("purchase_sessions", "cart_sessions").alias("cart_to_purchase"),
    )


FUNNEL_BY_BRAND_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
b AS (SELECT *, coalesce(nullif(trim(brand), ''), 'Unknown Brand') AS b FROM clean),
s AS (SELECT b AS brand,
             count(DISTINCT (user_id, user_session)) FILTER (WHERE event_type = 'view' AND user_session IS NOT NULL) AS v,
             count(DISTINCT (user_id, user_session)) FILTER (WHERE event_type = 'cart' AND user_session IS NOT NULL) AS c,
             count(DISTINCT (user_id, user_session)) FILTER (WHERE event_type = 'purchase' AND user_session IS NOT NULL) AS p
      FROM b GROUP BY 1)
SELECT brand, CAST(v AS BIGINT) AS view_sessions, CAST(c AS BIGINT) AS cart_sessions, CAST(p AS BIGINT) AS purchase_sessions,
       c / nullif(v, 0)::DOUBLE AS view_to_cart, p / nullif(c, 0)::DOUBLE AS cart_to_purchase FROM s"""
)


def hour_grid(spark: SparkSession) -> DataFrame:
    """The 24 hours of the day, for reports that list every hour."""
    return F.broadcast(spark.range(24).select(F.col("id").cast("int").alias("hour")))


def hourly_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows of each behaviour by hour of day (all 24 hours), with
    purchases per cart."""
    t = F.col("event_type")
    counts = (
        load_clean(spark, data_dir)
        .groupBy(event_hour("event_time").alias("hour"))
        .agg(
            F.count_if(t == "view").alias("views"),
            F.count_if(t == "cart").alias("carts"),
            F.count_if(t == "remove_from_cart").alias("removes"),
            F.count_if(t == "purchase").alias("purchases"),
        )
    )
    cols = ("views", "carts", "removes", "purchases")
    out = hour_grid(spark).join(counts, "hour", "left").select("hour", *[F.coalesce(c, F.lit(0)).alias(c) for c in cols])
    return out.withColumn("purchases_per_cart", safe_ratio("purchases", "carts"))


HOURLY_FUNNEL_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
c AS (SELECT CAST(hour(event_time) AS INTEGER) AS hour,
             count(*) FILTER (WHERE event_type = 'view') AS v, count(*) FILTER (WHERE event_type = 'cart') AS c,
             count(*) FILTER (WHERE event_type = 'remove_from_cart') AS r, count(*) FILTER (WHERE event_type = 'purchase') AS p
      FROM clean GROUP BY 1)
SELECT hour, CAST(coalesce(v, 0) AS BIGINT) AS views, CAST(coalesce(c, 0) AS BIGINT) AS carts,
       CAST(coalesce(r, 0) AS BIGINT) AS removes, CAST(coalesce(p, 0) AS BIGINT) AS purchases,
       coalesce(p, 0) / nullif(coalesce(c, 0), 0)::DOUBLE AS purchases_per_cart
FROM h LEFT JOIN c USING (hour)"""
)


def daily_funnel_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: views, carts, purchases, carting sessions and the share of them
    that bought the same day."""
    clean = load_clean(spark, data_dir).withColumn("day", F.to_date("event_time"))
    t = F.col("event_type")
    rows = clean.groupBy("day").agg(
        F.count_if(t == "view").alias("views"),
        F.count_if(t == "cart").alias("carts"),
        F.count_if(t == "purchase").alias("purchases"),
    )
    sessions = (
        clean.where(F.col("user_session").isNotNull() & t.isin("cart", "purchase"))
        .groupBy("day", "user_id", "user_session")
        .agg(F.bool_or(t == "cart").alias("_c"), F.bool_or(t == "purchase").alias("_p"))
        .groupBy("day")
        .agg(F.count_if("_c").alias("cart_sessions"), F.count_if(F.col("_c") & F.col("_p")).alias("buying_sessions"))
    )
    out = rows.join(sessions, "day", "left").select(
        "day",
        "views",
        "carts",
        "purchases",
        F.coalesce("cart_sessions", F.lit(0)).alias("cart_sessions"),
        F.coalesce("buying_sessions", F.lit(0)).alias("buying_sessions"),
    )
    return out.withColumn("session_conversion", safe_ratio("buying_sessions", "cart_sessions"))


DAILY_FUNNEL_TREND_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
r AS (SELECT CAST(event_time AS DATE) AS day, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts, count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM clean GROUP BY 1),
s AS (SELECT CAST(event_time AS DATE) AS day, user_id, user_session, bool_or(event_type = 'cart') AS c,
             bool_or(event_type = 'purchase') AS p FROM clean WHERE user_session IS NOT NULL GROUP BY 1, 2, 3),
sd AS (SELECT day, count(*) FILTER (WHERE c) AS cs, count(*) FILTER (WHERE c AND p) AS bs FROM s GROUP BY day)
SELECT day, CAST(views AS BIGINT) AS views, CAST(carts AS BIGINT) AS carts, CAST(purchases AS BIGINT) AS purchases,
       CAST(coalesce(cs, 0) AS BIGINT) AS cart_sessions, CAST(coalesce(bs, 0) AS BIGINT) AS buying_sessions,
       coalesce(bs, 0) / nullif(coalesce(cs, 0), 0)::DOUBLE AS session_conversion
FROM r LEFT JOIN sd USING (day)"""
)

