"""Which products and brands compete in the cart, and how much of a brand's loss is its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartscope.operators import competition
from cartscope.operators.cohorts import item_units, label_units
from cartscope.plans.common import ITEM_UNITS_SQL, load_clean, load_units, load_valid


def cart_association_rules(spark: SparkSession, data_dir: str, min_baskets: int = 2) -> DataFrame:
    """Products that shoppers cart together: per ordered pair the shared baskets, confidence, lift, and how
    often both were bought."""
    return competition.association_rules(label_units(load_valid(spark, data_dir), "item", "none"), min_baskets)


CART_ASSOCIATION_RULES_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
n AS (SELECT product_id, count(*) AS n FROM units GROUP BY 1),
total AS (SELECT count(DISTINCT (user_id, user_session)) AS baskets FROM units),
pairs AS (SELECT x.product_id AS antecedent, y.product_id AS consequent, count(*) AS baskets,
                 count(*) FILTER (WHERE x.group_type = 'A' AND y.group_type = 'A') AS both_bought
          FROM units x JOIN units y USING (user_id, user_session)
          WHERE x.product_id <> y.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT antecedent, consequent, p.baskets, p.baskets / a.n::DOUBLE AS confidence,
       p.baskets * total.baskets / (a.n::DOUBLE * c.n) AS lift, both_bought
FROM pairs p JOIN n a ON a.product_id = antecedent JOIN n c ON c.product_id = consequent, total"""
)


def comparison_shopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known brand, whether carted items are lost more often when the shopper also looked at a rival brand
    of the same category, cheaper or not."""
    events = load_valid(spark, data_dir)
    return competition.comparison_shopping(item_units(events), events)


COMPARISON_SHOPPING_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
seen AS (SELECT u.user_id, u.user_session, u.product_id, u.known_brand AS brand, u.group_type,
                count(v.price) AS rivals, count(*) FILTER (WHERE v.price < u.price) AS cheaper
         FROM units u LEFT JOIN clean v ON v.event_type = 'view' AND v.user_id = u.user_id AND v.user_session = u.user_session
              AND v.category_id = u.category_id AND nullif(trim(v.brand), '') <> u.known_brand
         WHERE u.known_brand IS NOT NULL GROUP BY ALL)
SELECT brand, CASE WHEN cheaper > 0 THEN 'cheaper' WHEN rivals > 0 THEN 'not_cheaper' ELSE 'none' END AS rival_seen,
       count(*) FILTER (WHERE group_type = 'A') AS n_a, count(*) FILTER (WHERE group_type = 'B') AS n_b,
       count(*) FILTER (WHERE group_type = 'C') AS n_c,
       count(*) FILTER (WHERE group_type = 'C') / nullif(count(*) FILTER (WHERE group_type = 'A'), 0)::DOUBLE AS risk_ratio
FROM seen GROUP BY 1, 2"""
)


def brand_like_for_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each known brand's removal rate remains against rival items of the same category, price
    range and time of day."""
    return competition.like_for_like(load_units(spark, data_dir))


BRAND_LIKE_FOR_LIKE_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
placed AS (SELECT known_brand AS brand, category_id, coalesce(daypart, 'other') AS part, (group_type = 'C')::INT AS lost,
                  CASE WHEN price < 5 THEN 0 WHEN price < 10 THEN 1 WHEN price < 20 THEN 2 WHEN price < 50 THEN 3 ELSE 4 END AS band
           FROM units WHERE known_brand IS NOT NULL),
own AS (SELECT brand, category_id, band, part, count(*) AS n, avg(lost) AS rate FROM placed GROUP BY ALL),
rival AS (SELECT o.brand, o.category_id, o.band, o.part, avg(p.lost) AS rate
          FROM own o JOIN placed p ON p.category_id IS NOT DISTINCT FROM o.category_id AND p.band = o.band AND p.part = o.part AND p.brand <> o.brand
          GROUP BY ALL),
matched AS (SELECT o.brand, sum(o.n) AS n, sum(o.n * o.rate) / sum(o.n) AS rate, sum(o.n * r.rate) / sum(o.n) AS rival_rate
            FROM own o JOIN rival r ON r.brand = o.brand AND r.category_id IS NOT DISTINCT FROM o.category_id AND r.band = o.band AND r.part = o.part
            GROUP BY 1)
SELECT b.brand, b.units, b.removal_rate, (SELECT avg(lost) FROM placed p WHERE p.brand <> b.brand) AS others_rate,
       CAST(coalesce(m.n, 0) AS BIGINT) AS matched, m.rate AS matched_rate, m.rival_rate
FROM (SELECT brand, count(*) AS units, avg(lost) AS removal_rate FROM placed GROUP BY 1) b LEFT JOIN matched m USING (brand)"""
)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether items carted below their usual price are bought more often than the same products at that price."""
    return competition.discount_response(load_units(spark, data_dir), load_clean(spark, data_dir))


DISCOUNT_RESPONSE_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
usual AS (SELECT product_id, price AS usual_price
          FROM (SELECT product_id, price, row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, price DESC) AS rn
                FROM clean GROUP BY 1, 2) WHERE rn = 1),
priced AS (SELECT product_id, (group_type = 'A')::INT AS bought,
                  CASE WHEN price < usual_price THEN 'below' WHEN price = usual_price THEN 'at' ELSE 'above' END AS price_position
           FROM units JOIN usual USING (product_id)),
control AS (SELECT product_id, avg(bought) AS rate FROM priced WHERE price_position = 'at' GROUP BY 1)
SELECT price_position, count(*) AS units, CAST(sum(bought) AS BIGINT) AS n_a, avg(bought) AS conversion_rate, avg(rate) AS expected_rate
FROM priced JOIN control USING (product_id) GROUP BY 1"""
)
