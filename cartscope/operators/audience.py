"""Shopper-level jobs: rival-brand substitution, and whom to remind of an open cart.

Reminder slots (slot_id, as_of, active_within_hours) are a small parameter table:
one row per reminder that is or was sent out. It is read as one array value, so
a time is placed among the slots without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartscope.functions.columns import known_brand, safe_ratio


def brand_substitution(units: DataFrame, events: DataFrame) -> DataFrame:
    """For each known brand's lost (B or C) carted items, the items whose
    shopper bought a rival known brand in the same session and category, with
    the mean of (rival price - item price).

    Purchases are first reduced to one row per (user, session, category,
    rival brand) with the mean price of their distinct rows, so the join
    pairs an item only with the few rival brands bought in its own session
    and category.
    """
    lost = units.where(F.col("group_type") != "A").withColumn("kb", known_brand("raw_brand")).where(F.col("kb").isNotNull())
    buys = (
        events.where((F.col("event_type") == "purchase") & F.col("user_session").isNotNull())
        .dropDuplicates()
        .withColumn("rival_brand", known_brand("brand"))
        .where(F.col("rival_brand").isNotNull())
        .groupBy("user_id", "user_session", "category_id", "rival_brand")
        .agg(F.avg(F.col("price").cast("double")).alias("rival_price"))
    )
    pairs = lost.join(buys, ["user_id", "user_session", "category_id"]).where(F.col("rival_brand") != F.col("kb"))
    return pairs.groupBy(F.col("kb").alias("brand"), "rival_brand").agg(
        F.count(F.lit(1)).alias("units"),
        F.avg(F.col("rival_price") - F.col("price").cast("double")).alias("mean_price_gap"),
    )


def numbered_slots(slots: DataFrame) -> DataFrame:
    """The slots with ``slot``, their number from 0 in order of time, and ``since``, the start of their window of activity."""
    since = F.col("as_of") - F.make_dt_interval(F.lit(0), F.col("active_within_hours"))
    number = F.row_number().over(Window.orderBy("as_of", "slot_id")) - 1
    return slots.select("slot_id", "as_of", since.alias("since"), number.alias("slot"))


def _slots_before(time: Column) -> Column:
    """How many of the slots in ``slots`` are earlier than ``time``, which is the number of the first slot at or after it."""
    return F.size(F.filter("slots", lambda slot: slot["as_of"] < time))


def _with_slots(df: DataFrame, numbered: DataFrame) -> DataFrame:
    """``df`` with all slots as one array value, ``slots``, on each row."""
    return df.withColumn("slots", numbered.agg(F.collect_list(F.struct("slot", "since", "as_of"))).scalar())


def open_spans(events: DataFrame, numbered: DataFrame, *figures: Column) -> DataFrame:
    """Carted products with the slots ``first_slot <= slot < end_slot`` at which they were still in the cart.

    A (user, product) is open from a time at which all its cart, removal and purchase rows (any session)
    are carts until the next such time. ``next_purchase`` is the first later purchase; ``figures`` are
    further aggregates of the rows that opened the span. Spans without a slot are left out.
    """
    t = F.col("event_time")
    moments = (
        events.where(F.col("event_type").isin("cart", "remove_from_cart", "purchase"))
        .groupBy("user_id", "product_id", "event_time")
        .agg(
            F.bool_and(F.col("event_type") == "cart").alias("open"),
            F.bool_or(F.col("event_type") == "purchase").alias("buys"),
            *figures,
        )
    )
    # These rows take much less space shuffled than sorted, so adaptive execution would join too many of them for one task.
    partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = moments.repartition(partitions, "user_id", "product_id")
    # From the latest row to the earliest, what comes later is a running value.
    latest_first = Window.partitionBy("user_id", "product_id").orderBy(F.desc("event_time"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    spans = moments.select(
        "*",
        F.lag("event_time").over(latest_first).alias("closed_at"),
        F.min(F.when(F.col("buys"), t)).over(later).alias("next_purchase"),
    ).where("open")
    end = F.when(F.col("closed_at").isNull(), F.size("slots")).otherwise(_slots_before(F.col("closed_at")))
    placed = _with_slots(spans, numbered).withColumns({"first_slot": _slots_before(t), "end_slot": end})
    return placed.drop("slots").where("first_slot < end_slot")


def active_shoppers(events: DataFrame, numbered: DataFrame) -> DataFrame:
    """Each (user_id, slot) in whose window of activity the user has any row."""
    t = F.col("event_time")
    touched = F.filter("slots", lambda slot: (slot["since"] <= t) & (t <= slot["as_of"]))
    return _with_slots(events, numbered).select("user_id", F.explode(touched["slot"]).alias("slot")).distinct()


def open_cart_audience(events: DataFrame, slots: DataFrame) -> DataFrame:
    """For each reminder slot, the shoppers active within its window and the products still in their cart.

    Active shoppers are found first; only their open products are looked up, so a cart that nobody comes
    back to costs one row however long it stays open.
    """
    numbered = numbered_slots(slots)
    active = active_shoppers(events, numbered).join(numbered.select("slot", "slot_id"), "slot")
    still_open = (F.col("slot") >= F.col("first_slot")) & (F.col("slot") < F.col("end_slot"))
    return open_spans(events, numbered).join(active, "user_id").where(still_open).select("slot_id", "user_id", "product_id")


def reminder_backtest(events: DataFrame, slots: DataFrame, horizon_hours: int = 24) -> DataFrame:
    """Per reminder slot, for active and inactive shoppers: users with open products, those products and their
    value, and how many were bought within ``horizon_hours`` after the slot.

    Open products aren't copied for each slot. A span adds to its user's figures at its first slot and takes
    off at its end, so running sums over a user's few changes give what was open whenever the user was
    active. Inactive shoppers hold the rest of each slot's total.
    """
    if horizon_hours <= 0:
        raise ValueError("horizon_hours must be positive")
    numbered = numbered_slots(slots)
    early = F.col("next_purchase") - F.make_dt_interval(F.lit(0), F.lit(horizon_hours))
    bought_from = F.when(F.col("next_purchase").isNotNull(), F.greatest("first_slot", _slots_before(early)))
    spans = _with_slots(open_spans(events, numbered, F.min("price").alias("value")), numbered).withColumn("bought_from", bought_from)
    bought = F.coalesce(F.col("bought_from") < F.col("end_slot"), F.lit(False)).cast("long")
    money = lambda amount: amount.cast("decimal(22,2)")

    def change(slot: str, items: int, value: Column, bought_items: Column) -> Column:
        return F.struct(
            F.col(slot).alias("slot"), F.lit(items).cast("long").alias("items"), money(value).alias("value"), bought_items.alias("bought")
        )

    changes = spans.select(
        "user_id",
        F.inline(
            F.array(
                change("first_slot", 1, F.col("value"), F.lit(0).cast("long")),
                change("bought_from", 0, F.lit(0), bought),
                change("end_slot", -1, -F.col("value"), -bought),
            )
        ),
    ).where("slot IS NOT NULL")
    visits = active_shoppers(events, numbered).select("user_id", "slot", F.lit(True).alias("active"))
    steps = (
        changes.unionByName(visits, allowMissingColumns=True)
        .groupBy("user_id", "slot")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("items", "value", "bought")], F.coalesce(F.bool_or("active"), F.lit(False)).alias("active"))
    )
    so_far = Window.partitionBy("user_id").orderBy("slot")
    held = steps.select("*", *[F.sum(c).over(so_far).alias(f"open_{c}") for c in ("items", "value", "bought")])
    has_any = (F.col("open_items") > 0).cast("long")
    had_any = (F.col("open_items") - F.col("items") > 0).cast("long")
    now = {"users": has_any, "items": F.col("open_items"), "value": F.col("open_value"), "bought": F.col("open_bought")}
    moved = {"users": has_any - had_any, "items": F.col("items"), "value": F.col("value"), "bought": F.col("bought")}
    per_slot = held.groupBy("slot").agg(
        *[F.sum(moved[c]).alias(f"moved_{c}") for c in moved],
        *[F.coalesce(F.sum(F.when(F.col("active"), now[c])), F.lit(0)).alias(f"active_{c}") for c in now],
    )
    # From here on there is one row per slot.
    up_to_here = Window.orderBy("slot")
    all_slots = numbered.select("slot", "slot_id").join(per_slot, "slot", "left")
    share = lambda c: F.coalesce(F.col(f"active_{c}"), F.lit(0))
    totals = all_slots.select("slot_id", *[share(c).alias(f"active_{c}") for c in now], *[F.sum(f"moved_{c}").over(up_to_here).alias(f"all_{c}") for c in now])
    kinds = [
        F.struct(F.lit(True).alias("active"), *[F.col(f"active_{c}").alias(c) for c in now]),
        F.struct(F.lit(False).alias("active"), *[(F.col(f"all_{c}") - F.col(f"active_{c}")).alias(c) for c in now]),
    ]
    return (
        totals.select("slot_id", F.inline(F.array(*kinds)))
        .where("items > 0")
        .select(
            "slot_id",
            "active",
            "users",
            F.col("items").alias("open_items"),
            money(F.col("value")).alias("open_value"),
            F.col("bought").alias("bought_items"),
            safe_ratio("bought", "items").alias("bought_share"),
        )
    )
