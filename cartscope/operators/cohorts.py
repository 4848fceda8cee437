"""Cohort labelling of carted items, sessions and user-months.

A *unit* is one key value (see :data:`GRAINS`) with at least one clean cart row.
Its three-way cohort is

* ``A`` - the same key also has a clean purchase row (bought),
* ``C`` - otherwise it has a clean remove_from_cart row (actively removed),
* ``B`` - otherwise (left in the cart),

regardless of row order. The two-way scheme merges B and C as lost.

Every label comes out of a single ``groupBy`` on the unit key that computes
existence flags and the earliest cart row together, so the whole labelling is
one shuffle with map-side partial aggregation: a hot key (one product or one
very active shopper) collapses to one partial row per input partition before
the shuffle. Flags and minima ignore repeated rows, so callers may pass the
valid log without the full-row dedup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartscope.functions.columns import clean_brand, event_hour

# Unit keys for each grain of analysis.
GRAINS = {
    "item": ["user_id", "user_session", "product_id"],
    "session": ["user_id", "user_session"],
    "user_month": ["user_id", "month"],
}

# Columns of the earliest cart row kept on each unit, in tie-break order after
# the time: smallest category_id, then category_code, brand and price, with
# NULL sorting first in each.
FIRST_CART_FIELDS = ["event_time", "category_id", "category_code", "brand", "price"]



def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def three_way(has_purchase: Column, has_remove: Column) -> Column:
    """Cohort letter from the purchase and removal flags (purchase wins)."""
    return F.when(has_purchase, F.lit("A")).when(has_remove, F.lit("C")).otherwise(F.lit("B"))


def _keyed_rows(events: DataFrame, grain: str) -> DataFrame:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {sorted(GRAINS)}")
    rows = events.where(F.col("event_type").isin("cart", "remove_from_cart", "purchase"))
    if grain == "user_month":
        return rows.withColumn("month", F.trunc(F.to_date("event_time"), "month"))
    return rows.where(F.col("user_session").isNotNull())


def label_units(events: DataFrame, grain: str = "item", first_cart: str = "row") -> DataFrame:
    """One row per unit with its cohort.

    ``first_cart`` selects what is kept of the earliest cart:

    * ``"row"``  - the whole earliest cart row (``cart_time``, ``category_id``,
      ``category_code``, ``brand`` as recorded, ``price``), ties broken as in
      :data:`FIRST_CART_FIELDS`;
    * ``"time"`` - only ``cart_time`` (keeps the aggregate hash-based);
    * ``"none"`` - nothing beyond the label.

    Output: the grain's keys, ``group_type`` and the chosen cart columns.
    """
    keys = GRAINS[grain]
    rows = _keyed_rows(events, grain)
    aggs = [
        F.bool_or(_is("purchase")).alias("_has_purchase"),
        F.bool_or(_is("remove_from_cart")).alias("_has_remove"),
    ]
    if first_cart == "row":
        aggs.append(F.min(F.when(_is("cart"), F.struct(*FIRST_CART_FIELDS))).alias("_first"))
        present = F.col("_first").isNotNull()
        extra = [F.col("_first.event_time").alias("cart_time")] + [
            F.col(f"_first.{c}").alias(c) for c in FIRST_CART_FIELDS[1:]
        ]
    elif first_cart == "time":
        aggs.append(F.min(F.when(_is("cart"), F.col("event_time"))).alias("cart_time"))
        present = F.col("cart_time").isNotNull()
        extra = [F.col("cart_time")]
    elif first_cart == "none":
        aggs.append(F.bool_or(_is("cart")).alias("_has_cart"))
        present = F.col("_has_cart")
        extra = []
    else:
        raise ValueError("first_cart must be 'row', 'time' or 'none'")
    return (
        rows.groupBy(*keys)
        .agg(*aggs)
        .where(present)
        .select(*keys, three_way(F.col("_has_purchase"), F.col("_has_remove")).alias("group_type"), *extra)
    )


def item_units(events: DataFrame) -> DataFrame:
    """Carted items with cohort, earliest cart row, cleaned brand and cart hour.

    Columns: user_id, user_session, product_id, group_type, cart_time,
    category_id, category_code, raw_brand, brand (trimmed, unknown as
    ``Unknown Brand``), price, cart_hour.
    """
    units = label_units(events, "item", "row")
    return units.withColumnRenamed("brand", "raw_brand").select(
        "*", clean_brand("raw_brand").alias("brand"), event_hour("cart_time").alias("cart_hour")
    )


def converted_carts(events: DataFrame) -> DataFrame:
    """Carted items also bought in the same session (any time order)."""
    units = label_units(events, "item", "none")
    return units.where(F.col("group_type") == "A").select(*GRAINS["item"])


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Carted items not bought in the same session, with ``lost_type`` C when the
    item was removed there and B otherwise. Disjoint from
    :func:`converted_carts`, and together they cover every carted item."""
    units = label_units(events, "item", "none")
    return units.where(F.col("group_type") != "A").select(*GRAINS["item"], F.col("group_type").alias("lost_type"))


def label_sessions_ab(events: DataFrame) -> DataFrame:
    """Two-way label per carting session: ``converted`` if the session has any
    purchase (any product, any order), else ``lost``."""
    units = label_units(events, "session", "none")
    label = F.when(F.col("group_type") == "A", F.lit("converted")).otherwise(F.lit("lost"))
    return units.select("user_id", "user_session", label.alias("label"))


def label_user_months(events: DataFrame) -> DataFrame:
    """Three-way label of each user's calendar month on that month's behaviour,
    sessions ignored (null sessions count)."""
    return label_units(events, "user_month", "none").select("user_id", "month", "group_type")


def cohort_table(events: DataFrame) -> DataFrame:
    """The saved cohort table: each carted item's earliest clean cart row (brand
    trimmed, missing as ``Unknown Brand``) plus ``group_type``."""
    units = label_units(events, "item", "row")
    return units.select(
        F.col("cart_time").alias("event_time"),
        F.lit("cart").alias("event_type"),
        "product_id",
        "category_id",
        "category_code",
        clean_brand("brand").alias("brand"),
        "price",
        "user_id",
        "user_session",
        "group_type",
    )


def cohort_counts(units: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Per group: units and the count of each cohort letter."""
    g = F.col("group_type")
    return units.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(g == "A").alias("n_a"),
        F.count_if(g == "B").alias("n_b"),
        F.count_if(g == "C").alias("n_c"),
    )


def label_within_days(events: DataFrame, days: int) -> DataFrame:
    """Two-way label with a conversion window: a carted item is ``converted``
    when the same user buys that product, in any session, at a time p with
    ``c <= p <= c + days`` for one of the item's cart times c.

    Pairs of carts and purchases are never formed. The calendar is cut into
    spans of ``days`` days, so the window of a cart ends in the span after its
    own. A purchase in the cart's span must come after it, one in the next span
    before the end of the window. So it is enough to know the first and last
    cart time per item and span, and per user, product and span the last
    purchase in it and the first one in the next.
    ``censored`` marks items whose earliest cart plus the window runs past the
    last event of the log.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    t = F.col("event_time")
    span = F.floor(F.unix_date(F.to_date(t)) / days)
    carts = (
        events.where((F.col("event_type") == "cart") & F.col("user_session").isNotNull())
        .groupBy("user_id", "user_session", "product_id", span.alias("span"))
        .agg(F.min(t).alias("c_min"), F.max(t).alias("c_max"))
    )
    buys = (
        events.where(F.col("event_type") == "purchase")
        .select("user_id", "product_id", t.alias("p"), F.posexplode(F.array(span, span - 1)).alias("later", "span"))
        .groupBy("user_id", "product_id", "span")
        .agg(F.max(F.when(F.col("later") == 0, F.col("p"))).alias("p_last"), F.min(F.when(F.col("later") == 1, F.col("p"))).alias("p_next"))
    )
    window = F.make_dt_interval(F.lit(days))
    hit = (F.col("p_last") >= F.col("c_min")) | (F.col("p_next") <= F.col("c_max") + window)
    matched = carts.join(buys, ["user_id", "product_id", "span"], "left")
    per_unit = matched.groupBy("user_id", "user_session", "product_id").agg(
        F.bool_or(hit).alias("_hit"), F.min("c_min").alias("_first")
    )
    last = events.agg(F.max(t)).scalar()
    return per_unit.select(
        "user_id",
        "user_session",
        "product_id",
        F.when(F.col("_hit"), F.lit("converted")).otherwise(F.lit("lost")).alias("label"),
        ((F.col("_first") + window) > last).alias("censored"),
    )


def cohort_summary(units: DataFrame) -> DataFrame:
    """Cohort sizes with conversion, abandonment and removal rates."""
    counts = units.agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("group_type") == "A").alias("n_a"),
        F.count_if(F.col("group_type") == "B").alias("n_b"),
        F.count_if(F.col("group_type") == "C").alias("n_c"),
    )
    return counts.select(
        "units",
        "n_a",
        "n_b",
        "n_c",
        F.try_divide(F.col("n_a").cast("double"), "units").alias("conversion_rate"),
        F.try_divide((F.col("n_b") + F.col("n_c")).cast("double"), "units").alias("abandonment_rate"),
        F.try_divide(F.col("n_c").cast("double"), "units").alias("removal_rate"),
    )
