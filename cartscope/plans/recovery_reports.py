"""Why carts are lost and how to win shoppers back: interrupted sessions, the traits that matter most,
reminders tried on past data, and segments to aim at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartscope.operators import audience, losses, segments
from cartscope.plans.common import CLEAN_ROWS_SQL, ITEM_UNITS_SQL, load_units, load_valid
from cartscope.sources.tables import read_table


def cart_break_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether lost carts are interrupted decisions: what shoppers do after the last carting of a session
    without purchase, and whether they come back."""
    return losses.cart_break_off(load_valid(spark, data_dir))


CART_BREAK_OFF_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
visits AS (SELECT * FROM clean WHERE user_session IS NOT NULL),
lost AS (SELECT user_id, user_session, max(event_time) FILTER (WHERE event_type = 'cart') AS last_cart, max(event_time) AS left_at
         FROM visits GROUP BY 1, 2
         HAVING bool_or(event_type = 'cart') AND NOT bool_or(event_type = 'purchase')),
ended AS (SELECT l.*, count(v.user_id) AS later, count(*) FILTER (WHERE v.event_type = 'remove_from_cart') AS removals
          FROM lost l LEFT JOIN visits v ON v.user_id = l.user_id AND v.user_session = l.user_session AND v.event_time > l.last_cart
          GROUP BY ALL),
back AS (SELECT e.user_id, e.user_session, e.left_at, CASE WHEN later = 0 THEN 'stopped' WHEN removals > 0 THEN 'removed' ELSE 'browsed_on' END AS ending,
                min(v.event_time) AS back_at, count(*) FILTER (WHERE v.event_type = 'purchase') AS buys
         FROM ended e LEFT JOIN visits v ON v.user_id = e.user_id AND v.user_session <> e.user_session AND v.event_time > e.left_at
         GROUP BY ALL)
SELECT ending, count(*) AS sessions, count(*) / sum(count(*)) OVER ()::DOUBLE AS share, count(back_at) AS returned,
       count(*) FILTER (WHERE buys > 0) AS bought_later, median(epoch_us(back_at) - epoch_us(left_at)) / 3.6e9 AS median_return_hours
FROM back GROUP BY 1"""
)


def loss_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand, category, price and time of day, ranked by how strongly each separates bought, left and removed items."""
    return losses.loss_drivers(load_units(spark, data_dir))


LOSS_DRIVER_RANKING_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
traits AS (
  SELECT 'brand' AS dimension, known_brand AS value, group_type FROM units WHERE known_brand IS NOT NULL
  UNION ALL SELECT 'category_id', category_id::VARCHAR, group_type FROM units
  UNION ALL SELECT 'price_band', CASE WHEN price < 5 THEN 'a' WHEN price < 10 THEN 'b' WHEN price < 20 THEN 'c' WHEN price < 50 THEN 'd' ELSE 'e' END, group_type FROM units
  UNION ALL SELECT 'cart_hour', cart_hour::VARCHAR, group_type FROM units),
n AS (SELECT dimension, count(*) AS n, count(DISTINCT group_type) AS r, count(DISTINCT coalesce(value, 'no value')) AS c FROM traits GROUP BY 1),
rows_ AS (SELECT dimension, value, count(*) AS total FROM traits GROUP BY 1, 2),
cols AS (SELECT dimension, group_type, count(*) AS total FROM traits GROUP BY 1, 2),
seen AS (SELECT dimension, value, group_type, count(*) AS o FROM traits GROUP BY 1, 2, 3),
tested AS (
  SELECT n.dimension, n.n, n.r, n.c, sum((coalesce(o, 0) - x.total * y.total / n.n::DOUBLE) ** 2 / (x.total * y.total / n.n::DOUBLE)) AS chi2
  FROM n JOIN rows_ x USING (dimension) JOIN cols y USING (dimension)
  LEFT JOIN seen s ON s.dimension = n.dimension AND s.value IS NOT DISTINCT FROM x.value AND s.group_type = y.group_type
  GROUP BY ALL),
strong AS (
  SELECT *, sqrt(greatest(0, chi2 / n - (r - 1) * (c - 1) / nullif(n - 1, 0)::DOUBLE)
                 / nullif(least(r - (r - 1) ** 2 / nullif(n - 1, 0)::DOUBLE, c - (c - 1) ** 2 / nullif(n - 1, 0)::DOUBLE) - 1, 0)) AS strength
  FROM tested)
SELECT CAST(row_number() OVER (ORDER BY strength DESC NULLS LAST, dimension) AS INT) AS rank, dimension, n, chi2, strength FROM strong"""
)


def evening_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether evening carts are lost because of the hour itself, or because other brands and shoppers are active then."""
    return losses.evening_effect(load_units(spark, data_dir))


EVENING_EFFECT_ADJUSTED_SQL = (
    "WITH "
    + ITEM_UNITS_SQL
    + """,
items AS (SELECT user_id, known_brand AS brand, group_type, daypart FROM units
          WHERE known_brand IS NOT NULL AND daypart IS NOT NULL AND group_type <> 'B'),
sorted AS (SELECT 'all' AS strata, NULL AS stratum, group_type, daypart FROM items
           UNION ALL SELECT 'brand', brand, group_type, daypart FROM items
           UNION ALL SELECT 'shopper', user_id::VARCHAR, group_type, daypart FROM items
           UNION ALL SELECT 'shopper_brand', user_id || ' ' || brand, group_type, daypart FROM items),
counted AS (SELECT strata, stratum, count(*)::DOUBLE AS n, count(DISTINCT daypart) AS parts,
                   count(*) FILTER (WHERE group_type = 'A' AND daypart = 'morning') AS am, count(*) FILTER (WHERE group_type = 'C' AND daypart = 'morning') AS cm,
                   count(*) FILTER (WHERE group_type = 'A' AND daypart = 'evening') AS ae, count(*) FILTER (WHERE group_type = 'C' AND daypart = 'evening') AS ce
            FROM sorted GROUP BY 1, 2)
SELECT w.strata, CAST(coalesce(sum(n) FILTER (WHERE parts = 2), 0) AS BIGINT) AS units, sum(ce * am / n) / nullif(sum(ae * cm / n), 0) AS odds_ratio
FROM (VALUES ('all'), ('brand'), ('shopper'), ('shopper_brand')) w(strata) LEFT JOIN counted c USING (strata) GROUP BY 1"""
)


def reminder_backtest(spark: SparkSession, data_dir: str, horizon_hours: int = 24) -> DataFrame:
    """The afternoon cart reminder tried on past data: how many open carts of active and of inactive shoppers
    were bought soon after each cut-off anyway."""
    return audience.reminder_backtest(load_valid(spark, data_dir), read_table(spark, data_dir, "reminder_slots"), horizon_hours)


REMINDER_BACKTEST_SQL = (
    "WITH "
    + CLEAN_ROWS_SQL
    + """,
k AS (SELECT * FROM clean WHERE event_type <> 'view'),
latest AS (SELECT s.slot_id, s.as_of, k.user_id, k.product_id, max(k.event_time) AS t
           FROM reminder_slots s JOIN k ON k.event_time <= s.as_of GROUP BY ALL),
still_open AS (SELECT l.*, min(k.price) AS value FROM latest l JOIN k ON k.user_id = l.user_id AND k.product_id = l.product_id AND k.event_time = l.t
               GROUP BY ALL HAVING bool_and(k.event_type = 'cart')),
visits AS (SELECT DISTINCT s.slot_id, c.user_id FROM reminder_slots s
           JOIN clean c ON c.event_time BETWEEN s.as_of - to_hours(s.active_within_hours) AND s.as_of),
bought AS (SELECT DISTINCT o.slot_id, o.user_id, o.product_id FROM still_open o
           JOIN k ON k.event_type = 'purchase' AND k.user_id = o.user_id AND k.product_id = o.product_id
                AND k.event_time > o.as_of AND k.event_time <= o.as_of + INTERVAL 24 HOUR)
SELECT o.slot_id, v.user_id IS NOT NULL AS active, count(DISTINCT o.user_id) AS users, count(*) AS open_items,
       CAST(sum(o.value) AS DECIMAL(22, 2)) AS open_value, count(b.user_id) AS bought_items, count(b.user_id) / count(*)::DOUBLE AS bought_share
FROM still_open o LEFT JOIN visits v ON v.slot_id = o.slot_id AND v.user_id = o.user_id
LEFT JOIN bought b ON b.slot_id = o.slot_id AND b.user_id = o.user_id AND b.product_id = o.product_id
GROUP BY 1, 2"""
)


def shopper_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Shoppers in ``k`` segments by how much they cart, buy and remove, and at what price."""
    return segments.with_segments(segments.shopper_figures(load_units(spark, data_dir)), k)
