"""Column-level helpers; every function returns a ``pyspark.sql.Column``."""

from cartscope.functions.columns import (
    DAYPARTS,
    EVENT_TYPES,
    UNKNOWN_BRAND,
    clean_brand,
    daypart,
    event_hour,
    in_hour_range,
    known_brand,
    percent,
    price_band,
    risk_verdict,
    safe_ratio,
)

__all__ = [
    "DAYPARTS",
    "EVENT_TYPES",
    "UNKNOWN_BRAND",
    "clean_brand",
    "daypart",
    "event_hour",
    "in_hour_range",
    "known_brand",
    "percent",
    "price_band",
    "risk_verdict",
    "safe_ratio",
]
