"""Samples, estimates, tests of independence and models against exact figures of the same rows."""

import csv
import datetime as dt
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from cartscope.plans import event_reports, model_reports, price_reports, shopper_reports
from cartscope.plans.common import load_clean, load_units
from cartscope.sources.tables import EVENT_COLUMNS


@pytest.fixture(scope="module")
def clean(spark, sf_mid):
    return load_clean(spark, sf_mid).collect()


@pytest.fixture(scope="module")
def units(spark, sf_mid):
    return load_units(spark, sf_mid).collect()


def test_sample_is_fixed_and_whole(spark, sf_mid, clean):
    rows = {tuple(r) for r in clean}
    for n in (1, 500, 10_000, len(rows) + 5):
        drawn = [tuple(r) for r in event_reports.event_sample(spark, sf_mid, n).collect()]
        assert len(drawn) == len(set(drawn)) == min(n, len(rows)) and set(drawn) <= rows
    draw = lambda **how: set(map(tuple, event_reports.event_sample(spark, sf_mid, 500, **how).collect()))
    assert draw() == draw() != draw(seed=7)
    # Kinds of events are drawn about as often as they occur.
    share = lambda some: sum(r[EVENT_COLUMNS.index("event_type")] == "view" for r in some) / len(some)
    assert abs(share(draw()) - share(rows)) < 0.1


def chi_square(cells):
    """n, chi-square, degrees of freedom and p-value from {(row, cohort): count} with all three cohorts, which
    makes the degrees even and the p-value a finite sum."""
    table = np.array([[cells.get((r, c), 0) for c in "ABC"] for r in {r for r, _ in cells}], dtype=float)
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    chi2, df = ((table - expected) ** 2 / expected).sum(), 2 * (len(table) - 1)
    return table.sum(), chi2, df, sum(math.exp(i * math.log(chi2 / 2) - chi2 / 2 - math.lgamma(i + 1)) for i in range(df // 2))


def test_independence_tests(spark, sf_mid, units):
    parts = {**dict.fromkeys(range(8, 12), "morning"), **dict.fromkeys(range(18, 22), "evening")}
    edges = [0, 5, 10, 50]
    brands = Counter((u.raw_brand.strip(" "), u.group_type) for u in units if (u.raw_brand or "").strip(" "))
    hours = Counter((parts[u.cart_hour], u.group_type) for u in units if u.cart_hour in parts)
    bands = Counter((min(bisect_right(edges, u.price), 3), u.group_type) for u in units if u.price <= 50)
    found = [
        (model_reports.brand_cohort_chi_square(spark, sf_mid), brands),
        (model_reports.cohort_daypart_chi_square(spark, sf_mid), hours),
        (price_reports.price_band_chi_square(spark, sf_mid, edges), bands),
    ]
    for df, cells in found:
        row = df.first()
        assert (row.n, row.chi2, row.df, row.p_value) == pytest.approx(chi_square(cells))


def test_distinct_counts_are_close(spark, sf_mid, clean):
    users, sessions, days, brands = defaultdict(set), defaultdict(set), Counter(), Counter()
    for r in clean:
        day, brand = r.event_time.date(), (r.brand or "").strip(" ") or "Unknown Brand"
        days[day] += 1
        brands[brand] += 1
        users[day].add(r.user_id)
        sessions[brand] |= {r.user_session} - {None}
    by_day = {r.day: (r.rows, r.users) for r in shopper_reports.approx_distinct_users_by_day(spark, sf_mid).collect()}
    by_brand = {r.brand: (r.rows, r.sessions) for r in shopper_reports.approx_distinct_sessions_by_brand(spark, sf_mid).collect()}
    for got, rows, exact in ((by_day, days, users), (by_brand, brands, sessions)):
        assert {k: n for k, (n, _) in got.items()} == rows
        assert all(abs(estimate - len(exact[k])) <= 0.05 * len(exact[k]) for k, (_, estimate) in got.items())


def assert_quantiles(rows, values):
    """Each value is one of its group's, at a rank within 1 % of the one asked for, rounded up to a whole one."""
    for r in rows:
        group = values[r[0]]
        assert r.n == len(group)
        first, last = bisect_left(group, r.value) + 1, bisect_right(group, r.value)
        assert first <= last and first - 0.01 * r.n <= math.ceil(r.q * r.n) and last + 0.01 * r.n >= r.q * r.n


def test_approximate_quantiles(spark, sf_mid, units):
    prices = defaultdict(list)
    for u in units:
        prices[u.brand].append(float(u.price))
    rows = price_reports.approx_price_quantiles_by_brand(spark, sf_mid).collect()
    assert {(r.brand, r.q) for r in rows} == {(b, q) for b in prices for q in (0.25, 0.5, 0.75)}
    assert_quantiles(rows, {b: sorted(v) for b, v in prices.items()})
    baskets = defaultdict(list)
    for r in price_reports.session_basket_summary(spark, sf_mid).collect():
        baskets[r.group_type].append(float(r.basket_value))
    rows = price_reports.approx_basket_value_quantiles(spark, sf_mid).collect()
    assert {(r.group_type, r.q) for r in rows} == {(g, q) for g in baskets for q in (0.25, 0.5, 0.75, 0.9, 0.99)}
    assert_quantiles(rows, {g: sorted(v) for g, v in baskets.items()})


def test_heavy_hitters(spark, sf_mid, clean):
    carts = Counter(r.product_id for r in clean if r.event_type == "cart")
    for share in (0.01, 0.001):
        got = {r.product_id: r.carts for r in shopper_reports.heavy_hitter_products(spark, sf_mid, share).collect()}
        assert got == {p: n for p, n in carts.items() if n >= share * carts.total()}


@pytest.mark.parametrize("job,letter,least", [("purchase_propensity_model", "A", 0.55), ("removal_risk_model", "C", 0.53)])
def test_models_tell_held_out_items_apart(spark, sf_mid, units, job, letter, least):
    truth = {(u.user_id, u.user_session, u.product_id): u.group_type == letter for u in units if u.user_id % 5 == 0}
    scores = {tuple(r)[:3]: r.probability for r in getattr(model_reports, job)(spark, sf_mid).collect()}
    assert scores.keys() == truth.keys() and all(0 <= p <= 1 for p in scores.values())
    yes, no = (np.array([p for k, p in scores.items() if truth[k] is side]) for side in (True, False))
    auc = ((yes[:, None] > no).mean() + (yes[:, None] >= no).mean()) / 2
    assert auc >= least
    assert abs(np.mean(list(scores.values())) - len(yes) / len(truth)) < 0.02
