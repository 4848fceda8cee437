"""Shared loading steps for the named jobs, and the SQL fragments that state
the same definitions for an independent check in DuckDB.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the shop tables
as ``<name>.parquet``: ``shop_events``, ``landing_lines``, ``hour_ranges`` and
``reminder_slots``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartscope.operators.cleaning import clean_events, valid_events
from cartscope.operators.cohorts import item_units
from cartscope.sources.tables import EVENT_SCHEMA, conform, read_table


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as stored, bound to the nine-column schema."""
    return conform(read_table(spark, data_dir, "shop_events"), EVENT_SCHEMA)


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid event rows, repeats not yet removed (enough for labelling)."""
    return valid_events(raw_events(spark, data_dir))


def load_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned log: valid rows, exact repeats kept once."""
    return clean_events(raw_events(spark, data_dir))


def load_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carted items with cohort and earliest-cart attributes."""
    return item_units(load_valid(spark, data_dir))


# DuckDB: the cleaned log.
CLEAN_ROWS_SQL = """
clean AS (
  SELECT DISTINCT event_time, event_type, product_id, category_id, category_code,
         brand, price, user_id, user_session
  FROM shop_events
  WHERE event_type IN ('view', 'cart', 'remove_from_cart', 'purchase')
    AND event_time IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL
    AND price IS NOT NULL AND price >= 0
)"""

# DuckDB: carted items with cohort letter and earliest cart row, using the
# window form (row_number) instead of the aggregate form used in Spark.
ITEM_UNITS_SQL = (
    CLEAN_ROWS_SQL
    + """,
unit_flags AS (
  SELECT user_id, user_session, product_id,
         bool_or(event_type = 'purchase') AS has_p,
         bool_or(event_type = 'remove_from_cart') AS has_r
  FROM clean WHERE user_session IS NOT NULL
  GROUP BY user_id, user_session, product_id
  HAVING bool_or(event_type = 'cart')
),
first_cart AS (
  SELECT * FROM (
    SELECT user_id, user_session, product_id, event_time AS cart_time, category_id,
           category_code, brand AS raw_brand, price,
           row_number() OVER (PARTITION BY user_id, user_session, product_id
             ORDER BY event_time, category_id NULLS FIRST, category_code NULLS FIRST,
                      brand NULLS FIRST, price NULLS FIRST) AS rn
    FROM clean WHERE event_type = 'cart' AND user_session IS NOT NULL
  ) WHERE rn = 1
),
units AS (
  SELECT f.user_id, f.user_session, f.product_id,
         CASE WHEN has_p THEN 'A' WHEN has_r THEN 'C' ELSE 'B' END AS group_type,
         c.cart_time, c.category_id, c.category_code, c.raw_brand,
         COALESCE(NULLIF(trim(c.raw_brand), ''), 'Unknown Brand') AS brand,
         NULLIF(trim(c.raw_brand), '') AS known_brand,
         c.price, CAST(hour(c.cart_time) AS INTEGER) AS cart_hour,
         CASE WHEN hour(c.cart_time) BETWEEN 8 AND 11 THEN 'morning'
              WHEN hour(c.cart_time) BETWEEN 18 AND 21 THEN 'evening' END AS daypart
  FROM unit_flags f JOIN first_cart c USING (user_id, user_session, product_id)
)"""
)

# DuckDB: known-brand x daypart cohort counts.
BRAND_DAYPART_CELLS_SQL = (
    ITEM_UNITS_SQL
    + """,
cells AS (
  SELECT known_brand AS brand, daypart,
         CAST(count(*) AS BIGINT) AS units,
         CAST(count(*) FILTER (WHERE group_type = 'A') AS BIGINT) AS n_a,
         CAST(count(*) FILTER (WHERE group_type = 'B') AS BIGINT) AS n_b,
         CAST(count(*) FILTER (WHERE group_type = 'C') AS BIGINT) AS n_c
  FROM units WHERE known_brand IS NOT NULL AND daypart IS NOT NULL
  GROUP BY 1, 2
)"""
)
