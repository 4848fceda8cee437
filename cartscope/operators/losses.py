"""Why carts are lost: what shoppers do after the last carting, and which traits of an item matter most."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartscope.functions.columns import DAYPARTS, daypart, known_brand, safe_ratio
from cartscope.operators.brands import known_brand_units
from cartscope.operators.cohorts import cohort_counts
from cartscope.operators.competition import PRICE_STEPS, price_step


def lost_sessions(events: DataFrame) -> DataFrame:
    """Sessions that carted and bought nothing, with ``left_at``, their latest row, and their ``ending``:
    ``stopped`` right after the last carting, ``removed`` an item after it, or ``browsed_on``."""
    t, kind = F.col("event_time"), F.col("event_type")
    sessions = (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_id", "user_session")
        .agg(
            F.max(F.when(kind == "cart", t)).alias("last_cart"),
            F.max(F.when(kind == "remove_from_cart", t)).alias("last_removal"),
            F.max(t).alias("left_at"),
            F.bool_or(kind == "purchase").alias("bought"),
        )
    )
    ending = (
        F.when(F.col("left_at") == F.col("last_cart"), "stopped")
        .when(F.col("last_removal") > F.col("last_cart"), "removed")
        .otherwise("browsed_on")
    )
    return sessions.where(F.col("last_cart").isNotNull() & ~F.col("bought")).select("user_id", "user_session", "left_at", ending.alias("ending"))


def cart_break_off(events: DataFrame) -> DataFrame:
    """Per ending of lost sessions: their number and share, how many shoppers came back in another session,
    bought anything then, and the median hours until they were back.

    Whatever a user does after a session's latest row belongs to other sessions, so the next and the later
    rows of the user answer both questions. They are looked up among the user's distinct times: the log has
    whole seconds, which bounds their number even for a user with a large part of all rows.
    """
    latest_first = Window.partitionBy("user_id").orderBy(F.desc("event_time"))
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    moments = (
        events.where(F.col("user_session").isNotNull())
        .groupBy("user_id", "event_time")
        .agg(F.bool_or(F.col("event_type") == "purchase").alias("buys"))
        .select(
            "user_id",
            F.col("event_time").alias("left_at"),
            F.lag("event_time").over(latest_first).alias("back_at"),
            F.coalesce(F.bool_or("buys").over(later), F.lit(False)).alias("buys_later"),
        )
    )
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    hours = (micros("back_at") - micros("left_at")) / 3.6e9
    # Counting equal delays first keeps the median's input small.
    delays = (
        lost_sessions(events)
        .join(moments, ["user_id", "left_at"])
        .groupBy("ending", hours.alias("hours"))
        .agg(F.count("*").alias("n"), F.count_if("buys_later").alias("bought"))
    )
    endings = delays.groupBy("ending").agg(
        F.sum("n").alias("sessions"),
        F.coalesce(F.sum(F.when(F.col("hours").isNotNull(), F.col("n"))), F.lit(0)).alias("returned"),
        F.sum("bought").alias("bought_later"),
        F.percentile("hours", F.lit(0.5), F.col("n")).alias("median_return_hours"),
    )
    share = safe_ratio("sessions", F.sum("sessions").over(Window.partitionBy()))
    return endings.select("ending", "sessions", share.alias("share"), "returned", "bought_later", "median_return_hours")


def loss_drivers(units: DataFrame, steps: Sequence[float] = PRICE_STEPS) -> DataFrame:
    """Known brand, category, price range and cart hour, ranked by how strongly each goes with an item's cohort.

    Strength is Cramer's V with the correction for bias, so a dimension doesn't gain by having many values.
    All dimensions are counted in one aggregation. Chi-square comes from sums over a dimension's values
    (n times the sum of O^2 / (row total * column total), less n), so expected counts need no second pass.
    """
    values = {
        "brand": known_brand("raw_brand"),
        "category_id": F.col("category_id"),
        "price_band": price_step("price", steps),
        "cart_hour": F.col("cart_hour"),
    }
    traits = F.array(*[F.struct(F.lit(name).alias("dimension"), value.cast("string").alias("value")) for name, value in values.items()])
    cells = cohort_counts(
        units.select("group_type", F.inline(traits)).where("dimension <> 'brand' OR value IS NOT NULL"), "dimension", "value"
    )
    letters = ("n_a", "n_b", "n_c")
    sums = cells.groupBy("dimension").agg(
        F.sum("units").alias("n"),
        F.count("*").alias("values"),
        *[F.sum(g).alias(g) for g in letters],
        *[F.sum(F.col(g).cast("double") * F.col(g) / F.col("units")).alias(f"{g}_spread") for g in letters],
    )
    met = sum((F.coalesce(safe_ratio(f"{g}_spread", g), F.lit(0.0)) for g in letters), F.lit(0.0))
    groups = sum(((F.col(g) > 0).cast("int") for g in letters), F.lit(0))
    tested = sums.select("dimension", "n", "values", groups.alias("groups"), F.greatest(F.col("n") * (met - 1), F.lit(0.0)).alias("chi2"))
    r, c, rest = F.col("groups") - 1, F.col("values") - 1, F.col("n") - 1
    excess = F.greatest(F.lit(0.0), F.col("chi2") / F.col("n") - safe_ratio(r * c, rest))
    least = F.least(r - safe_ratio(r * r, rest), c - safe_ratio(c * c, rest))
    strength = F.when(rest > 0, F.sqrt(safe_ratio(excess, least)))
    ranked = tested.withColumn("strength", strength)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("strength"), "dimension"))
    return ranked.select(rank.alias("rank"), "dimension", "n", "chi2", "strength")


# What items are compared within: nothing, their brand, their shopper, or both.
STRATA = {"all": (), "brand": ("brand",), "shopper": ("user_id",), "shopper_brand": ("user_id", "brand")}


def evening_effect(units: DataFrame, dayparts: Sequence[tuple[str, int, int]] = DAYPARTS) -> DataFrame:
    """Odds of removal rather than purchase in the later of two dayparts against the earlier, compared within strata.

    If the ratio is above 1 over all items but near 1 within shoppers or brands, it is other shoppers or brands,
    not the hour, that lose carts then. Strata are pooled by the Mantel-Haenszel formula, to which a stratum with
    one daypart adds nothing. Items are counted per shopper and brand once, and all strata add up these counts.
    Each way of sorting has a row, also without items.
    """
    (early, *_), (late, *_) = dayparts
    part, group = F.col("daypart"), F.col("group_type")
    cells = {f"{letter}_{name}": (part == name) & (group == letter) for letter in "AC" for name in (early, late)}
    placed = known_brand_units(units).withColumn("daypart", daypart("cart_hour", dayparts)).where(group.isin("A", "C") & part.isNotNull())
    counted = placed.groupBy("user_id", "brand").agg(*[F.count_if(test).alias(name) for name, test in cells.items()])
    key = lambda name, by, kind: (F.col(name) if name in by else F.lit(None).cast(kind)).alias(name)
    ways = F.array(*[F.struct(F.lit(way).alias("strata"), key("user_id", by, "bigint"), key("brand", by, "string")) for way, by in STRATA.items()])
    strata = counted.select(*cells, F.inline(ways)).groupBy("strata", "user_id", "brand").agg(*[F.sum(name).alias(name) for name in cells])
    a_early, a_late, c_early, c_late = (F.col(name).cast("double") for name in cells)
    n = a_early + a_late + c_early + c_late
    pooled = strata.groupBy("strata").agg(
        F.sum(F.when((a_early + c_early > 0) & (a_late + c_late > 0), n)).cast("bigint").alias("units"),
        F.sum(c_late * a_early / n).alias("lost_late"),
        F.sum(a_late * c_early / n).alias("lost_early"),
    )
    rows = units.sparkSession.createDataFrame([(way,) for way in STRATA], "strata string")
    return rows.join(pooled, "strata", "left").select(
        "strata", F.coalesce("units", F.lit(0)).alias("units"), safe_ratio("lost_late", "lost_early").alias("odds_ratio")
    )
