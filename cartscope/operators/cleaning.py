"""Row filters over the event log: validity, period, behaviour and hour ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartscope.functions.columns import EVENT_TYPES, event_hour, in_hour_range
from cartscope.sources.tables import EVENT_COLUMNS


def is_valid_event() -> F.Column:
    """Row test of a usable event: a known behaviour spelled exactly, the time,
    product, user and price present, and a price that is not negative."""
    return (
        F.col("event_type").isin(*EVENT_TYPES)
        & F.col("event_time").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("price") >= 0)
    )


def valid_events(raw: DataFrame) -> DataFrame:
    """Keep valid rows but leave exact repeats in place.

    Labelling carted items only needs existence flags and minima per key, which
    repeated rows cannot change, so those jobs skip the full-row dedup shuffle.
    The filter is a plain predicate and reaches the Parquet scan.
    """
    return raw.where(is_valid_event())


def clean_events(raw: DataFrame) -> DataFrame:
    """The cleaned log: valid rows with exact repeats (all nine columns) kept once.

    Nulls in category, brand and session are kept, as are zero prices and rows
    outside the study month; no column is altered.

    Few rows are repeats, so rows are shuffled before they are compared: looking
    for repeats within each scan task first would hold nearly all it has read in memory.
    """
    return valid_events(raw.select(*EVENT_COLUMNS)).repartition(*EVENT_COLUMNS).dropDuplicates()


def in_period(events: DataFrame, start: str = "2019-12-01 00:00:00", end: str = "2020-01-01 00:00:00") -> DataFrame:
    """Rows with ``start <= event_time < end`` (a half-open range, so adjacent
    ranges never overlap or leave gaps)."""
    t = F.col("event_time")
    return events.where((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz")))


def of_type(events: DataFrame, types: Sequence[str]) -> DataFrame:
    """Rows of the chosen behaviours."""
    return events.where(F.col("event_type").isin(*types))


def in_hours(events: DataFrame, first: int, last: int, ts: str = "event_time") -> DataFrame:
    """Rows whose hour lies in ``[first, last]``, wrapping midnight when first > last."""
    return events.where(in_hour_range(event_hour(ts), first, last))


def range_hours(ranges: DataFrame) -> DataFrame:
    """Expand named hour ranges (range_name, range_set, first_hour, last_hour)
    into one row per (range, hour) it covers, so that later joins on the hour
    are equi-joins rather than range conditions. A range listed twice still
    covers each hour once."""
    hours = F.sequence(F.lit(0), F.lit(23))
    return (
        ranges.select("range_name", "range_set", "first_hour", "last_hour", F.explode(hours).alias("hour"))
        .where(in_hour_range("hour", F.col("first_hour"), F.col("last_hour")))
        .select("range_name", "range_set", "hour")
        .distinct()
    )


def tag_hour_ranges(events: DataFrame, ranges: DataFrame, ts: str = "event_time") -> DataFrame:
    """One row per event row and named range containing its hour, with
    ``range_name`` in front; repeated rows stay repeated.

    The range table is a small parameter table: expanded to (range, hour) it is
    broadcast behind a row-count check, and the join is an equi-join on hour.
    """
    expanded = range_hours(ranges).select("range_name", "hour")
    tagged = events.withColumn("_hour", event_hour(ts))
    return tagged.join(expanded, tagged["_hour"] == expanded["hour"], "inner").select(
        "range_name", *[c for c in events.columns]
    )
