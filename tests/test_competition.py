"""Rules, rivals and like-for-like comparisons on small made-up logs, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from cartscope.operators import competition
from cartscope.operators.cohorts import item_units, label_units
from cartscope.sources.tables import EVENT_SCHEMA


@pytest.fixture(scope="module")
def log(spark):
    def build(rows):
        """Events from (session, type, product, category, brand, price[, hour]); the session's first letter is its user."""
        full = [
            (dt.datetime(2019, 12, 1, r[6] if len(r) > 6 else 9), r[1], r[2], r[3], None, r[4], Decimal(str(r[5])), ord(r[0][0]), r[0])
            for r in rows
        ]
        return spark.createDataFrame(full, EVENT_SCHEMA)

    return build


def found(df):
    return {tuple(r)[:2]: tuple(round(v, 6) if isinstance(v, float) else v for v in tuple(r)[2:]) for r in df.collect()}


@pytest.mark.parametrize("split", [1, 2, 1000])
def test_association_rules(log, split):
    carts = {"a1": [1, 2, 3], "b1": [1, 2], "b2": [1, 2, 3, 4], "c1": [3], "d1": [1]}
    rows = [(s, "cart", p, 1, "x", 5) for s, products in carts.items() for p in products]
    rows += [("a1", "cart", 1, 1, "x", 5, 10), ("a1", "purchase", 1, 1, "x", 5), ("a1", "purchase", 2, 1, "x", 5), ("b1", "purchase", 1, 1, "x", 5)]
    items = label_units(log(rows), "item", "none")
    assert found(competition.association_rules(items, 2, split)) == {
        (1, 2): (3, 0.75, 1.25, 1), (2, 1): (3, 1.0, 1.25, 1),
        (1, 3): (2, 0.5, 0.833333, 0), (3, 1): (2, 0.666667, 0.833333, 0),
        (2, 3): (2, 0.666667, 1.111111, 0), (3, 2): (2, 0.666667, 1.111111, 0),
    }
    assert len(found(competition.association_rules(items, 1, split))) == 12  # product 4 meets three others, both ways
    assert found(competition.association_rules(items, 4, split)) == {}


def test_rivals_seen(log):
    rows = [
        ("a1", "cart", 1, 7, "own", 10), ("a1", "view", 2, 7, "rival", 9, 23), ("a1", "view", 3, 7, "own", 1),
        ("b1", "cart", 1, 7, "own", 10), ("b1", "view", 2, 7, " rival ", 10), ("b1", "remove_from_cart", 1, 7, "own", 10),
        ("c1", "cart", 1, 7, "own", 10), ("c1", "view", 2, 8, "rival", 1), ("c2", "view", 2, 7, "rival", 1), ("c1", "view", 4, 7, " ", 1), ("c1", "purchase", 1, 7, "own", 10),
        ("d1", "cart", 1, 7, "own", 10), ("d1", "view", 2, 7, "rival", 12), ("d1", "view", 5, 7, "third", 3), ("d1", "remove_from_cart", 1, 7, "own", 10),
        ("d1", "cart", 5, 7, "third", 3), ("d1", "cart", 6, 7, None, 3),
    ]
    events = log(rows)
    assert found(competition.comparison_shopping(item_units(events), events)) == {
        ("own", "cheaper"): (0, 1, 1, None), ("own", "not_cheaper"): (0, 0, 1, None),
        ("own", "none"): (1, 0, 0, 0.0), ("third", "not_cheaper"): (0, 1, 0, None),
    }


def test_like_for_like(log):
    lost = lambda session, *item: [(session, "cart", *item), (session, "remove_from_cart", *item)]
    rows = [
        *lost("a1", 1, 7, "x", 4.99), ("b1", "cart", 1, 7, "x", 4), *lost("c1", 2, 7, "y", 1), ("d1", "cart", 2, 7, "y", 1), ("e1", "cart", 3, 7, "z", 2),
        *lost("f1", 1, 7, "x", 5), ("g1", "cart", 2, 7, "y", 1, 19), ("h1", "cart", 4, 8, "alone", 1),
    ]
    got = {r.brand: tuple(None if v is None else round(v, 6) for v in tuple(r)[1:]) for r in competition.like_for_like(item_units(log(rows))).collect()}
    assert got == {
        "x": (3, 0.666667, 0.2, 2, 0.5, 0.333333),
        "y": (3, 0.333333, 0.4, 2, 0.5, 0.333333),
        "z": (1, 0.0, 0.428571, 1, 0.0, 0.5),
        "alone": (1, 0.0, 0.428571, 0, None, None),
    }
    only = competition.like_for_like(item_units(log(rows[-1:]))).first()
    assert only.others_rate is None and only.units == 1


def test_discount_response(log):
    buy = lambda session, *item: [(session, "cart", *item), (session, "purchase", *item)]
    rows = [
        *buy("a1", 1, 7, "x", 10), ("b1", "cart", 1, 7, "x", 10), *buy("c1", 1, 7, "x", 8), ("d1", "cart", 1, 7, "x", 12),
        ("e1", "cart", 2, 7, "x", 5), ("f1", "view", 2, 7, "x", 6),  # as often: the higher price is the usual one, and never carted
        ("g1", "cart", 3, 7, "x", 5), ("h1", "view", 3, 7, "x", 4),
    ]
    events = log(rows)
    got = {r.price_position: tuple(r)[1:] for r in competition.discount_response(item_units(events), events).collect()}
    assert got == {"at": (3, 1, pytest.approx(1 / 3), pytest.approx(1 / 3)), "below": (1, 1, 1.0, 0.5), "above": (1, 0, 0.0, 0.5)}
