"""Break-offs, loss drivers, reminders and segments on small made-up logs, worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from cartscope.operators import audience, losses, segments
from cartscope.operators.cohorts import item_units
from cartscope.plans import recovery_reports
from cartscope.sources.tables import EVENT_SCHEMA

START = dt.datetime(2019, 12, 1)


def log(spark, rows):
    """Events from (hours after the start, session, type, product, price); the session's first letter is its user,
    and a session named by that letter alone is missing."""
    full = [
        (START + dt.timedelta(hours=h), kind, product, 1, None, "x", Decimal(str(price)), ord(session[0]), session if len(session) > 1 else None)
        for h, session, kind, product, price in rows
    ]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def test_break_off(spark):
    events = log(spark, [
        (0, "a1", "cart", 1, 5), (4, "a2", "view", 9, 5), (6, "a3", "purchase", 8, 5),  # back after 4 hours, bought after 6
        (0, "b1", "cart", 1, 5), (1, "b1", "view", 2, 5), (1, "b", "view", 2, 5), (9, "b", "purchase", 1, 5),  # no session: no return
        (0, "c1", "remove_from_cart", 1, 5), (1, "c1", "cart", 1, 5), (1, "c2", "view", 1, 5),  # at the same time isn't after
        (0, "d1", "cart", 1, 5), (2, "d1", "remove_from_cart", 1, 5), (1, "d2", "purchase", 3, 5), (5, "d2", "view", 3, 5),
        (0, "e1", "cart", 1, 5), (3, "e1", "purchase", 2, 5),  # bought something, so not lost
        (0, "f1", "cart", 1, 5), (1, "f2", "view", 1, 5),
    ])
    got = {r.ending: tuple(r)[1:] for r in losses.cart_break_off(events.union(events)).collect()}
    assert got == {
        "stopped": (3, 0.6, 2, 1, 2.5),
        "browsed_on": (1, 0.2, 0, 0, None),
        "removed": (1, 0.2, 1, 0, 3.0),
    }
    assert losses.cart_break_off(events.limit(0)).collect() == []


def test_loss_drivers(spark):
    def units(rows):
        return spark.createDataFrame(
            [(g, b, c, Decimal(p), h) for g, b, c, p, h in rows], "group_type string, raw_brand string, category_id long, price decimal(12,2), cart_hour int"
        )

    # Brand decides everything, price nothing; there is one category; the item without a brand counts elsewhere.
    rows = [("A", "x", 1, p, 9) for p in (1, 7)] * 5 + [("C", " y", 1, p, 9) for p in (1, 7)] * 5 + [("A", " ", 1, 1, 10)]
    got = {r.dimension: r for r in losses.loss_drivers(units(rows)).collect()}
    assert [got[d]["rank"] for d in ("brand", "cart_hour", "price_band", "category_id")] == [1, 2, 3, 4]
    assert got["brand"].n == 20 and got["brand"].chi2 == pytest.approx(20)
    assert got["brand"].strength == pytest.approx(math.sqrt((1 - 1 / 19) / (1 - 1 / 19)))
    assert got["category_id"].n == 21 and got["category_id"].strength is None and got["price_band"].strength == 0
    single = losses.loss_drivers(units(rows[:1])).collect()
    assert [(r["rank"], r.dimension, r.strength) for r in single] == [(1, "brand", None), (2, "cart_hour", None), (3, "category_id", None), (4, "price_band", None)]


def test_evening_effect(spark):
    """Two made-up shoppers who each lose carts at all hours alike, but the one who loses more shops in the evening."""
    counts = {(1, "A", 9): 8, (1, "C", 9): 2, (1, "A", 19): 4, (1, "C", 19): 1, (2, "A", 9): 1, (2, "C", 9): 4, (2, "A", 19): 2, (2, "C", 19): 8}
    rows = [(user, group, "x", hour) for (user, group, hour), n in counts.items() for _ in range(n)]
    rows += [(3, "C", "y", 19)] * 5 + [(1, "B", "x", 19), (1, "C", None, 19), (1, "C", "x", 12)]
    units = spark.createDataFrame(rows, "user_id long, group_type string, raw_brand string, cart_hour int")
    got = {r.strata: (r.units, r.odds_ratio) for r in losses.evening_effect(units).collect()}
    assert got == {
        "all": (35, pytest.approx(14 * 9 / (6 * 6))), "brand": (30, pytest.approx(9 * 9 / (6 * 6))),
        "shopper": (30, pytest.approx(1)), "shopper_brand": (30, pytest.approx(1)),
    }
    assert {tuple(r) for r in losses.evening_effect(units.limit(0)).collect()} == {(way, 0, None) for way in losses.STRATA}


def slots(spark, *rows):
    return spark.createDataFrame([(i, START + dt.timedelta(hours=h), w) for i, h, w in rows], "slot_id long, as_of timestamp_ntz, active_within_hours int")


REMINDED = [
    (0, "a1", "cart", 1, 5), (0, "a1", "cart", 1, 4), (1, "a", "cart", 2, 7),  # product 1 stays open, at its lower price
    (12, "a1", "purchase", 2, 7),  # bought 2 hours after the slot at 10
    (0, "b1", "cart", 1, 9), (10, "b1", "remove_from_cart", 1, 9), (11, "b2", "cart", 1, 8), (40, "b2", "purchase", 1, 8),
    (0, "c1", "cart", 3, 2), (5, "c1", "cart", 3, 2), (5, "c1", "remove_from_cart", 3, 2), (34, "c1", "purchase", 3, 2),
    (3, "d1", "cart", 4, 1), (9, "d1", "view", 5, 1),
]


def test_reminder_backtest(spark):
    when = slots(spark, (7, 10, 2), (8, 20, 9), (9, 4, 4), (5, 20, 1))
    got = {(r.slot_id, r.active): tuple(r)[2:] for r in audience.reminder_backtest(log(spark, REMINDED), when).collect()}
    assert got == {
        (9, True): (4, 5, Decimal("23.00"), 1, 1 / 5),  # at 4: all shoppers; a's product 2 is bought 8 hours later
        (7, True): (1, 1, Decimal("1.00"), 0, 0.0),  # at 10: d looked around; b removed the item just then
        (7, False): (1, 2, Decimal("11.00"), 1, 0.5),
        (8, True): (2, 2, Decimal("12.00"), 1, 0.5),  # at 20, active since 11: a bought at 12, b carted at 11
        (8, False): (1, 1, Decimal("1.00"), 0, 0.0),
        (5, False): (3, 3, Decimal("13.00"), 1, 1 / 3),
    }
    brief = {(r.slot_id, r.active): r.bought_items for r in audience.reminder_backtest(log(spark, REMINDED), when, 2).collect()}
    assert brief == {(9, True): 0, (7, True): 0, (7, False): 1, (8, True): 0, (8, False): 0, (5, False): 0}
    assert audience.reminder_backtest(log(spark, REMINDED).limit(0), when).collect() == []


def test_audience_is_the_active_part_of_the_backtest(spark):
    when = slots(spark, (7, 10, 2), (8, 20, 9), (9, 4, 4))
    got = {tuple(r) for r in audience.open_cart_audience(log(spark, REMINDED), when).collect()}
    a, b, c, d = map(ord, "abcd")
    assert got == {(9, a, 1), (9, a, 2), (9, b, 1), (9, c, 3), (9, d, 4), (7, d, 4), (8, a, 1), (8, b, 1)}


def test_segments_of_real_shoppers(spark, sf_small):
    rows = recovery_reports.shopper_segments(spark, sf_small).collect()
    assert len({r.user_id for r in rows}) == len(rows) and {r.segment for r in rows} == {0, 1, 2, 3}
    x = np.array([(math.log(r.units), r.conversion_rate, r.removal_rate, math.log1p(r.mean_price)) for r in rows])
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    own = np.array([r.segment for r in rows])
    means = np.array([x[own == s].mean(axis=0) for s in range(4)])
    distances = ((x[:, None] - means) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == own).mean() >= 0.95
    assert distances[np.arange(len(own)), own].sum() <= 0.6 * (x**2).sum()


def test_few_kinds_of_shoppers(spark):
    rows = [(h, f"{user}1", kind, 1, 5) for user in "abcdef" for h, kind in ((0, "cart"), (1, "purchase" if user < "d" else "view"))]
    figures = segments.shopper_figures(item_units(log(spark, rows)))
    got = {chr(r.user_id): (r.units, r.conversion_rate, r.removal_rate, r.mean_price, r.segment) for r in segments.with_segments(figures).collect()}
    assert got == {u: (1, 1.0, 0.0, 5.0, 0) if u < "d" else (1, 0.0, 0.0, 5.0, 1) for u in "abcdef"}
    assert {r.segment for r in segments.with_segments(figures.where("conversion_rate = 1")).collect()} == {0}
    assert segments.with_segments(figures.limit(0)).collect() == []
