"""How products and brands compete in the cart: what is carted together, what
rivals a shopper looked at, and brands and prices compared like for like.

``units`` are carted items from :func:`cartscope.operators.cohorts.item_units`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartscope.functions.columns import DAYPARTS, daypart, known_brand, safe_ratio
from cartscope.operators.brands import known_brand_units
from cartscope.operators.cohorts import cohort_counts

# Lower ends of the price bands after the first one.
PRICE_STEPS = (5, 10, 20, 50)


def association_rules(items: DataFrame, min_baskets: int = 2, split: int = 1000) -> DataFrame:
    """Ordered pairs of products carted in one session at least ``min_baskets`` times.

    ``items`` has a row per session and carted product with its ``group_type``.
    Products in too few baskets can't be part of a pair and leave before pairs
    are made. A basket of more than ``split`` products is dealt over several
    tasks: each gets some of its products and meets all others. Pairs are counted
    once and turned into two rules at the end.
    """
    if min_baskets < 1 or split < 1:
        raise ValueError("min_baskets and split must be positive")
    basket = ["user_id", "user_session"]
    frequent = items.groupBy("product_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    kept = items.join(frequent, "product_id").select(*basket, "product_id", "n", (F.col("group_type") == "A").alias("bought"))
    sized = kept.withColumn("parts", F.ceil(F.count("*").over(Window.partitionBy(*basket)) / split).cast("int"))
    left = sized.select(*basket, F.pmod(F.hash("product_id"), "parts").alias("part"), F.struct("product_id", "n").alias("x"), F.col("bought").alias("x_bought"))
    right = sized.select(*basket, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.struct("product_id", "n").alias("y"), F.col("bought").alias("y_bought"))
    met = left.join(right, [*basket, "part"]).where("x.product_id < y.product_id")
    pairs = met.groupBy("x", "y").agg(F.count("*").alias("baskets"), F.count_if(F.col("x_bought") & F.col("y_bought")).alias("both_bought"))
    both_ways = F.explode(F.array(F.struct("x", "y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"))))
    rules = pairs.where(F.col("baskets") >= min_baskets).select(both_ways.alias("rule"), "baskets", "both_bought")
    total = items.select(*basket).distinct().agg(F.count("*")).scalar()
    shared = F.col("baskets").cast("double")
    return rules.select(
        F.col("rule.x.product_id").alias("antecedent"),
        F.col("rule.y.product_id").alias("consequent"),
        "baskets",
        (shared / F.col("rule.x.n")).alias("confidence"),
        (shared * total / (F.col("rule.x.n").cast("double") * F.col("rule.y.n"))).alias("lift"),
        "both_bought",
    )


def rival_views(units: DataFrame, events: DataFrame) -> DataFrame:
    """Known-brand ``units`` with ``rival_seen``: whether the shopper looked at another known brand of the
    category in the session, and at one below the item's price (``cheaper``, ``not_cheaper`` or ``none``).

    Of each session and category only the lowest prices of two brands are kept: one of them is the cheapest
    rival of any item there, so items never meet all views.
    """
    place = ["user_id", "user_session", "category_id"]
    seen = events.where((F.col("event_type") == "view") & F.col("user_session").isNotNull()).withColumn("rival", known_brand("brand"))
    lowest = seen.where(F.col("rival").isNotNull()).groupBy(*place, "rival").agg(F.min("price").alias("rival_price"))
    nth = F.row_number().over(Window.partitionBy(*place).orderBy("rival_price", "rival"))
    two = lowest.withColumn("nth", nth).where("nth <= 2").groupBy(*place).agg(
        F.max(F.when(F.col("nth") == 1, F.struct("rival", "rival_price"))).alias("first"),
        F.max(F.when(F.col("nth") == 2, F.struct("rival", "rival_price"))).alias("second"),
    )
    cheapest = F.when(F.col("first.rival") != F.col("brand"), F.col("first.rival_price")).otherwise(F.col("second.rival_price"))
    label = F.when(cheapest.isNull(), "none").when(cheapest < F.col("price"), "cheaper").otherwise("not_cheaper")
    return known_brand_units(units).join(two, place, "left").withColumn("rival_seen", label).drop("first", "second")


def comparison_shopping(units: DataFrame, events: DataFrame) -> DataFrame:
    """Cohort sizes and loss-risk ratio per known brand and kind of rival seen."""
    counts = cohort_counts(rival_views(units, events), "brand", "rival_seen")
    return counts.select("brand", "rival_seen", "n_a", "n_b", "n_c", safe_ratio("n_c", "n_a").alias("risk_ratio"))


def price_step(price: Column | str, steps: Sequence[float] = PRICE_STEPS) -> Column:
    """Number of ``steps`` that a price has reached."""
    price = F.col(price) if isinstance(price, str) else price
    return sum(((price >= step).cast("int") for step in steps), F.lit(0))


def like_for_like(units: DataFrame, steps: Sequence[float] = PRICE_STEPS, dayparts: Sequence[tuple[str, int, int]] = DAYPARTS) -> DataFrame:
    """Each known brand's removal rate next to that of rival items of the same category, price range and daypart.

    Items are counted per brand and cell first. What rivals did in a cell is its total less the brand's own
    part, so brands are never paired.
    """
    cell = ["category_id", "step", "daypart"]
    placed = known_brand_units(units).withColumn("step", price_step("price", steps)).withColumn("daypart", daypart("cart_hour", dayparts))
    own = placed.groupBy("brand", *cell).agg(F.count("*").alias("n"), F.count_if(F.col("group_type") == "C").alias("lost"))
    around = Window.partitionBy(*cell)
    rivals = own.select(
        "*",
        (F.sum("n").over(around) - F.col("n")).alias("rival_n"),
        (F.sum("lost").over(around) - F.col("lost")).alias("rival_lost"),
    )
    matched = lambda value: F.sum(F.when(F.col("rival_n") > 0, value).otherwise(0))
    per_brand = rivals.groupBy("brand").agg(
        F.sum("n").alias("units"),
        F.sum("lost").alias("lost"),
        matched(F.col("n")).alias("matched"),
        matched(F.col("lost")).alias("matched_lost"),
        matched(F.col("n") * safe_ratio("rival_lost", "rival_n")).alias("expected"),
    )
    total = own.agg(F.struct(F.sum("n").alias("n"), F.sum("lost").alias("lost"))).scalar()
    return per_brand.select(
        "brand",
        "units",
        safe_ratio("lost", "units").alias("removal_rate"),
        safe_ratio(total["lost"] - F.col("lost"), total["n"] - F.col("units")).alias("others_rate"),
        "matched",
        safe_ratio("matched_lost", "matched").alias("matched_rate"),
        safe_ratio("expected", "matched").alias("rival_rate"),
    )


def usual_prices(events: DataFrame) -> DataFrame:
    """The most frequent price of each product in the cleaned log, the highest of equally frequent ones."""
    counted = events.groupBy("product_id", "price").agg(F.count("*").alias("n"))
    return counted.groupBy("product_id").agg(F.max(F.struct("n", "price")).alias("most")).select("product_id", F.col("most.price").alias("usual_price"))


def discount_response(units: DataFrame, events: DataFrame) -> DataFrame:
    """Conversion of items carted below, at or above their product's usual price, next to what the same
    products reach at that price. Products never carted at their usual price are left out."""
    usual = F.col("usual_price")
    position = F.when(F.col("price") < usual, "below").when(F.col("price") == usual, "at").otherwise("above")
    priced = units.join(usual_prices(events), "product_id").withColumn("price_position", position)
    counts = cohort_counts(priced, "product_id", "price_position").select("product_id", "price_position", "units", "n_a")
    control = counts.where("price_position = 'at'").select("product_id", safe_ratio("n_a", "units").alias("rate"))
    compared = counts.join(control, "product_id").groupBy("price_position")
    sums = compared.agg(F.sum("units").alias("units"), F.sum("n_a").alias("n_a"), F.sum(F.col("units") * F.col("rate")).alias("expected"))
    return sums.select("price_position", "units", "n_a", safe_ratio("n_a", "units").alias("conversion_rate"), safe_ratio("expected", "units").alias("expected_rate"))
