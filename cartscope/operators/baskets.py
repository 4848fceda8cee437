"""Session baskets: what a session carted, what it was worth, how it ended."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartscope.operators.cohorts import three_way


def session_baskets(events: DataFrame) -> DataFrame:
    """One row per carting session (non-null session with a cart row).

    ``products`` counts its distinct carted products, ``basket_value`` sums the
    price of each product's earliest cart row in the session (ties: smallest
    category_id, category_code, brand, price, NULL first), and ``group_type``
    is A if the session bought anything, else C if it removed anything, else B.

    Two aggregations and no join: the first reduces rows to one per (session,
    product) with flags and the earliest cart row, the second rolls those up
    per session; both combine map-side, so a busy session shrinks before
    either shuffle.
    """
    t = F.col("event_type")
    rows = events.where(F.col("user_session").isNotNull() & t.isin("cart", "remove_from_cart", "purchase"))
    first = F.min(F.when(t == "cart", F.struct("event_time", "category_id", "category_code", "brand", "price")))
    per_product = rows.groupBy("user_id", "user_session", "product_id").agg(
        F.bool_or(t == "purchase").alias("_p"), F.bool_or(t == "remove_from_cart").alias("_r"), first.alias("_f")
    )
    per_session = per_product.groupBy("user_id", "user_session").agg(
        F.count(F.col("_f")).alias("products"),
        F.sum(F.col("_f.price")).alias("basket_value"),
        F.bool_or("_p").alias("_p"),
        F.bool_or("_r").alias("_r"),
    )
    return per_session.where(F.col("products") > 0).select(
        "user_id", "user_session", "products", "basket_value", three_way(F.col("_p"), F.col("_r")).alias("group_type")
    )
