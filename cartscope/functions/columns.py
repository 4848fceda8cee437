"""Scalar column expressions shared by every job.

All helpers build JVM-side expressions so they stay inside whole-stage codegen;
none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four shopper behaviours a clean log may hold, matched exactly.
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")

# Label given to rows whose brand is missing or blank.
UNKNOWN_BRAND = "Unknown Brand"

# Default named hour ranges used to compare the time of carting: the strongest
# buying hours (morning) against the strongest losing hours (evening).
DAYPARTS = (("morning", 8, 11), ("evening", 18, 21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_hour(ts: Column | str = "event_time") -> Column:
    """Hour of day, 0-23, of a timestamp as recorded (no time-zone shift)."""
    return F.hour(_col(ts))


def in_hour_range(hour: Column | str, first: Column | int, last: Column | int) -> Column:
    """True when ``hour`` lies in ``[first, last]``; a range with ``first > last``
    wraps midnight. Works for literal bounds and for bound columns."""
    h = _col(hour)
    lo = first if isinstance(first, Column) else F.lit(first)
    hi = last if isinstance(last, Column) else F.lit(last)
    return F.when(lo <= hi, (h >= lo) & (h <= hi)).otherwise((h >= lo) | (h <= hi))


def daypart(hour: Column | str, ranges: Sequence[tuple[str, int, int]] = DAYPARTS) -> Column:
    """Name of the first range containing ``hour``, or NULL outside all ranges."""
    expr = None
    for name, first, last in ranges:
        cond = in_hour_range(hour, first, last)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def price_band(price: Column | str, edges: Sequence[float]) -> Column:
    """Band number from 0 for ``edges`` e0 < ... < ek: band i is [e_i, e_(i+1)),
    the last band also holds ek; prices outside [e0, ek] give NULL."""
    edges = [float(e) for e in edges]
    if len(edges) < 2 or any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("price edges must be at least two strictly increasing values")
    p = _col(price).cast("double")
    expr = F.when(p.isNull() | (p < edges[0]) | (p > edges[-1]), F.lit(None).cast("int"))
    for i, hi in enumerate(edges[1:-1]):
        expr = expr.when(p < hi, F.lit(i))
    return expr.otherwise(F.lit(len(edges) - 2))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent(part: Column | str, whole: Column | str, digits: int = 2) -> Column:
    """Percentage of ``part`` in ``whole`` rounded half up; NULL for a zero whole."""
    return F.round(F.lit(100.0) * safe_ratio(part, whole), digits)


def known_brand(brand: Column | str = "brand") -> Column:
    """Brand trimmed of spaces, NULL when missing or blank."""
    return F.nullif(F.trim(_col(brand)), F.lit(""))


def clean_brand(brand: Column | str = "brand") -> Column:
    """Brand trimmed of spaces, with missing or blank brands as ``Unknown Brand``."""
    return F.coalesce(known_brand(brand), F.lit(UNKNOWN_BRAND))


def risk_verdict(ratio: Column | str) -> Column:
    """Verdict on a C-to-A loss-risk ratio: above 1 ``loss_risk``, below 1
    ``purchase_leaning``, exactly 1 ``neutral``, NULL for a NULL ratio."""
    r = _col(ratio)
    return (
        F.when(r > 1, F.lit("loss_risk"))
        .when(r < 1, F.lit("purchase_leaning"))
        .when(r == 1, F.lit("neutral"))
    )
