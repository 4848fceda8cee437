"""Operator checks on small hand-built inputs, brute-force references and
published figures."""

import csv
import datetime as dt
import io
import math
import os
import random
import re
from decimal import Decimal

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from cartscope.functions.columns import daypart, price_band
from cartscope.operators import brands, cohorts, stats
from cartscope.operators.audience import brand_substitution, open_cart_audience
from cartscope.operators.cleaning import clean_events
from cartscope.operators.models import cell_logit
from cartscope.operators.quantiles import exact_quantiles
from cartscope.plans.event_reports import funnel_by_brand
from cartscope.sources.tables import EVENT_SCHEMA, read_cohorts, read_events, write_cohorts

# A made-up shop log exercising duplicates, purchase-before-cart, removal then
# purchase, cross-session purchases, a null session, a blank brand, a zero
# and a negative price.
EDGE_LOG = """event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session
2019-12-01 07:59:59,view,1,10,nail,alpha,10.00,1,s1
2019-12-01 08:00:00,cart,1,10,nail,alpha,10.00,1,s1
2019-12-01 08:00:00,cart,1,10,nail,alpha,10.00,1,s1
2019-12-01 08:10:00,purchase,1,10,nail,alpha,10.00,1,s1
2019-12-01 11:59:59,cart,2,20,hair,beta,4.00,1,s1
2019-12-01 17:55:00,view,2,20,hair,beta,4.00,2,s2
2019-12-01 18:00:00,cart,2,20,hair,beta,4.00,2,s2
2019-12-01 18:05:00,remove_from_cart,2,20,hair,beta,4.00,2,s2
2019-12-01 21:59:59,cart,1,10,nail,alpha,10.00,3,s3
2019-12-01 22:01:00,remove_from_cart,1,10,nail,alpha,10.00,3,s3
2019-12-01 22:05:00,purchase,1,10,nail,alpha,10.00,3,s3
2019-12-02 12:00:00,cart,1,10,nail,alpha,10.00,4,s4
2019-12-04 12:00:00,purchase,1,10,nail,alpha,10.00,4,s5
2019-12-03 09:00:00,purchase,2,20,hair,beta,4.00,5,s6
2019-12-03 09:30:00,cart,2,20,hair,beta,4.00,5,s6
2019-12-03 03:00:00,cart,3,30,,,0.00,6,s7
2019-12-03 10:00:00,remove_from_cart,1,10,nail,alpha,10.00,7,s8
2019-12-03 10:00:00,cart,1,10,nail,alpha,10.00,8,
2019-12-03 10:00:00,view,1,10,nail,alpha,10.00,9,s9
2019-12-03 10:00:00,cart,1,10,nail,alpha,10.00,10,s10
2019-12-03 10:05:00,remove_from_cart,1,10,nail,alpha,10.00,10,s10
2019-12-03 10:09:00,purchase,4,10,nail,beta,8.00,10,s10
2019-12-03 10:00:00,cart,2,20,hair,beta,-1.00,11,s11
"""


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for r in csv.DictReader(io.StringIO(EDGE_LOG)):
        rows.append(
            (
                dt.datetime.strptime(r["event_time"], "%Y-%m-%d %H:%M:%S"),
                r["event_type"],
                int(r["product_id"]),
                int(r["category_id"]),
                r["category_code"] or None,
                r["brand"] or None,
                Decimal(r["price"]),
                int(r["user_id"]),
                r["user_session"] or None,
            )
        )
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_cleaning_drops_repeat_and_negative_price(edge):
    clean = clean_events(edge)
    assert clean.count() == 21
    counts = {r.event_type: r["count"] for r in clean.groupBy("event_type").count().collect()}
    assert counts == {"view": 3, "cart": 9, "remove_from_cart": 4, "purchase": 5}


def test_item_labels(edge):
    units = cohorts.label_units(clean_events(edge), "item", "row")
    got = {(r.user_session, r.product_id): r.group_type for r in units.collect()}
    assert got == {
        ("s1", 1): "A",
        ("s1", 2): "B",
        ("s2", 2): "C",
        ("s3", 1): "A",
        ("s4", 1): "B",
        ("s6", 2): "A",
        ("s7", 3): "B",
        ("s10", 1): "C",
    }


def test_session_and_user_month_labels(edge):
    events = clean_events(edge)
    s = {r.user_session: r.group_type for r in cohorts.label_units(events, "session", "none").collect()}
    assert s == {"s1": "A", "s3": "A", "s6": "A", "s10": "A", "s4": "B", "s7": "B", "s2": "C"}
    u = {r.user_id: r.group_type for r in cohorts.label_user_months(events).collect()}
    assert u == {1: "A", 3: "A", 4: "A", 5: "A", 10: "A", 6: "B", 8: "B", 2: "C"}


def test_conversion_window(edge):
    events = clean_events(edge)
    one = {(r.user_session, r.product_id) for r in cohorts.label_within_days(events, 1).collect() if r.label == "converted"}
    assert one == {("s1", 1), ("s3", 1)}
    two = {(r.user_session, r.product_id) for r in cohorts.label_within_days(events, 2).collect() if r.label == "converted"}
    assert two == {("s1", 1), ("s3", 1), ("s4", 1)}


@pytest.mark.parametrize("days", [1, 3, 7])
def test_conversion_window_against_all_pairs(spark, days):
    """Made-up carts and purchases around 1970, many exactly as far apart as the window is long."""
    rng = random.Random(days)
    rows = []
    for _ in range(600):
        time = dt.datetime(1969, 12, 20) + dt.timedelta(hours=12 * rng.randint(0, 60), microseconds=rng.choice([-1, 0, 0, 1]))
        user, session = rng.choice([None, *range(40)]), rng.choice([None, "s1", "s2", "s3"])
        rows.append((time, rng.choice(["cart", "cart", "purchase", "view"]), rng.randint(1, 2), 1, None, None, Decimal(1), user, session))
    window, last = dt.timedelta(days=days), max(r[0] for r in rows)
    carts, buys = {}, {}
    for time, kind, product, *_, user, session in rows:
        if kind == "cart" and session:
            carts.setdefault((user, session, product), []).append(time)
        if kind == "purchase" and user is not None:
            buys.setdefault((user, product), []).append(time)
    want = {
        (*unit, "converted" if any(c <= p <= c + window for c in times for p in buys.get(unit[::2], [])) else "lost", min(times) + window > last)
        for unit, times in carts.items()
    }
    got = cohorts.label_within_days(spark.createDataFrame(rows + rows[:50], EVENT_SCHEMA), days).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_brand_funnel_reads_the_log_once(spark, edge, tmp_path):
    extra = [
        (dt.datetime(2019, 12, 5), "remove_from_cart", 5, 10, None, "gamma", Decimal("1.00"), 12, "s12"),
        (dt.datetime(2019, 12, 5), "purchase", 6, 10, None, "delta", Decimal("1.00"), 12, None),
        (dt.datetime(2019, 12, 5), "view", 1, 10, None, " alpha ", Decimal("1.00"), 1, "s1"),
        (dt.datetime(2019, 12, 5), "View", 7, 10, None, "invalid", Decimal("1.00"), 1, "s1"),
    ]
    edge.unionByName(spark.createDataFrame(extra, EVENT_SCHEMA)).write.parquet(str(tmp_path / "shop_events.parquet"))
    funnel = funnel_by_brand(spark, str(tmp_path))
    plan = funnel._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan
    assert {tuple(r) for r in funnel.collect()} == {
        ("alpha", 2, 4, 3, 2.0, 0.75),
        ("beta", 1, 3, 2, 3.0, 2 / 3),
        ("Unknown Brand", 0, 1, 0, None, 0.0),
        ("gamma", 0, 0, 0, None, None),
        ("delta", 0, 0, 0, None, None),
    }


def test_converted_and_abandoned_partition_units(edge):
    events = clean_events(edge)
    conv = {tuple(r) for r in cohorts.converted_carts(events).collect()}
    lost = {tuple(r)[:3] for r in cohorts.abandoned_carts(events).collect()}
    units = {tuple(r)[:3] for r in cohorts.label_units(events, "item", "none").collect()}
    assert not conv & lost and conv | lost == units


def test_brand_daypart_crosstab(edge):
    units = cohorts.item_units(clean_events(edge))
    cells = {(r.brand, r.daypart): (r.n_a, r.n_b, r.n_c) for r in brands.brand_daypart_cells(units).collect()}
    assert cells == {
        ("alpha", "morning"): (1, 0, 1),
        ("alpha", "evening"): (1, 0, 0),
        ("beta", "morning"): (1, 1, 0),
        ("beta", "evening"): (0, 0, 1),
    }


def test_substitution(edge):
    events = clean_events(edge)
    rows = brand_substitution(cohorts.item_units(events), events).collect()
    assert [(r.brand, r.rival_brand, r.units, r.mean_price_gap) for r in rows] == [("alpha", "beta", 1, -2.0)]


def test_open_cart_audience(spark, edge):
    slots = spark.createDataFrame([(1, dt.datetime(2019, 12, 1, 16, 0), 10000)], "slot_id long, as_of timestamp_ntz, active_within_hours int")
    got = [(r.user_id, r.product_id) for r in open_cart_audience(clean_events(edge), slots).collect()]
    assert got == [(1, 2)]


def test_published_crosstab_ratios(spark):
    # Percentages of a published brand x daypart table, as counts per 10,000 items.
    table = [
        ("masura", "morning", 1706, 4006, 4288),
        ("masura", "evening", 1306, 4292, 4402),
        ("runail", "morning", 2234, 4326, 3440),
        ("runail", "evening", 1804, 4718, 3478),
    ]
    cells = spark.createDataFrame(table, "brand string, daypart string, n_a long, n_b long, n_c long").withColumn(
        "units", F.col("n_a") + F.col("n_b") + F.col("n_c")
    )
    report = {(r.brand, r.daypart): r for r in brands.risk_report(cells).collect()}
    assert round(report[("masura", "morning")].risk_ratio, 2) == 2.51
    assert round(report[("runail", "evening")].risk_ratio, 2) == 1.93
    assert {r.verdict for r in report.values()} == {"loss_risk"}
    pairs = [(r.dominant, r.dominated) for r in brands.brand_dominance(cells).collect()]
    assert pairs == [("masura", "runail")]
    shift = {r.brand: r.d_pct_a for r in brands.daypart_shift(cells).collect()}
    assert round(shift["masura"], 2) == -4.0 and round(shift["runail"], 2) == -4.3
    eff = {(r.brand, r.daypart): r for r in brands.brand_time_effects(cells).collect()}
    gap_brand = 2 * (eff[("masura", "morning")].brand_effect)
    gap_time = 2 * (eff[("masura", "evening")].daypart_effect)
    assert abs(gap_brand - 0.524315) < 1e-5 and abs(gap_time - 0.259097) < 1e-5


def test_t_tests_and_chi_square(spark):
    df = spark.createDataFrame([("A", float(x)) for x in [1, 2, 3, 4, 5]] + [("B", float(x)) for x in [2, 4, 6, 8, 10, 30]], "g string, x double")
    m = stats.group_moments(df, "x", F.col("g") == "A", F.col("g") == "B")
    welch = stats.t_test(m).collect()[0]
    assert abs(welch.t + 1.657608) < 1e-6 and abs(welch.df - 5.287123) < 1e-6 and abs(welch.p_value - 0.155111) < 1e-6
    pooled = stats.t_test(m, equal_var=True).collect()[0]
    assert abs(pooled.t + 1.506419) < 1e-6 and pooled.df == 9 and abs(pooled.p_value - 0.166225) < 1e-6
    t3 = spark.createDataFrame([(10, 20, 30), (20, 20, 0)], "a long, b long, c long")
    r = stats.chi_square(t3, ["a", "b", "c"]).collect()[0]
    assert abs(r.chi2 - 30.555556) < 1e-6 and r.df == 2 and abs(r.p_value - 2.317103e-07) < 1e-12
    t2 = spark.createDataFrame([(30, 70), (20, 80)], "a long, b long")
    r = stats.chi_square(t2, ["a", "b"]).collect()[0]
    y = stats.chi_square(t2, ["a", "b"], yates=True).collect()[0]
    assert abs(r.chi2 - 2.666667) < 1e-6 and abs(r.p_value - 0.102470) < 1e-6
    assert abs(y.chi2 - 2.16) < 1e-9 and abs(y.p_value - 0.141645) < 1e-6


def test_exact_quantiles_brute_force(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 50))) for g in "abc" for _ in range(rng.randint(1, 400))]
    rows += [("d", 3.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "x", ["g"], probs).collect()}
    for g in "abcd":
        xs = np.array(sorted(x for k, x in rows if k == g))
        for i, p in enumerate(probs):
            assert abs(got[g][f"q_{i}"] - float(np.quantile(xs, p))) < 1e-9
        assert got[g].n == len(xs)


def test_exact_quantiles_with_ties_brute_force(spark):
    rng = random.Random(11)
    rows = [("smooth", rng.random() * 1000.0) for _ in range(6000)]
    rows += [("ties", float(rng.randint(0, 9))) for _ in range(6000)]
    rows += [("small", float(v)) for v in (5, 1, 4)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.5, 0.75, 0.999, 1.0]
    got = {r.g: r for r in exact_quantiles(df, "x", ["g"], probs).collect()}
    for g in ("smooth", "ties", "small"):
        xs = np.array(sorted(x for k, x in rows if k == g))
        for i, p in enumerate(probs):
            assert abs(got[g][f"q_{i}"] - float(np.quantile(xs, p))) < 1e-9, (g, p)
        assert got[g].n == len(xs)


def test_price_band_edges(spark):
    df = spark.createDataFrame([(x,) for x in [-1.0, 0.0, 9.99, 10.0, 29.99, 30.0, 30.01]], "p double")
    got = [r.b for r in df.select(price_band("p", [0, 10, 20, 30]).alias("b")).collect()]
    assert got == [None, 0, 0, 1, 2, 2, None]


def test_daypart_wraps_midnight(spark):
    df = spark.createDataFrame([(h,) for h in range(24)], "h int")
    got = [r.d for r in df.select(daypart("h", [("late", 22, 2), ("noon", 12, 12)]).alias("d")).collect()]
    assert [h for h, d in enumerate(got) if d == "late"] == [0, 1, 2, 22, 23] and got[12] == "noon"


def test_cell_logit_matches_newton(spark):
    cells_py = [("a", "morning", 30, 10), ("a", "evening", 20, 15), ("b", "morning", 25, 25), ("b", "evening", 10, 30), ("c", "morning", 40, 5), ("c", "evening", 30, 12)]
    cells = spark.createDataFrame(cells_py, "brand string, daypart string, n_a long, n_c long")
    fit = {r.term: (r.estimate, r.std_error) for r in cell_logit(spark, cells).collect()}
    # Newton-Raphson on the same grouped binomial data.
    X, y, w = [], [], []
    for b, d, na, nc in cells_py:
        X.append([1.0, float(b == "b"), float(b == "c"), float(d == "evening")])
        y.append(nc / (na + nc))
        w.append(na + nc)
    X, y, w = np.array(X), np.array(y), np.array(w, float)
    beta = np.zeros(4)
    for _ in range(50):
        mu = 1 / (1 + np.exp(-X @ beta))
        info = X.T @ (X * (w * mu * (1 - mu))[:, None])
        beta = beta + np.linalg.solve(info, X.T @ (w * (y - mu)))
    se = np.sqrt(np.diag(np.linalg.inv(info)))
    for name, i in (("intercept", 0), ("brand:b", 1), ("brand:c", 2), ("evening", 3)):
        assert abs(fit[name][0] - beta[i]) < 1e-6 and abs(fit[name][1] - se[i]) < 1e-6


def test_cohort_table_round_trip(spark, edge, tmp_path):
    table = cohorts.cohort_table(clean_events(edge))
    path = str(tmp_path / "cohorts")
    write_cohorts(table, path)
    assert sorted(map(tuple, read_cohorts(spark, path).collect())) == sorted(map(tuple, table.collect()))
    write_cohorts(table, path + "_csv", fmt="csv")
    assert sorted(map(tuple, read_cohorts(spark, path + "_csv", fmt="csv").collect())) == sorted(map(tuple, table.collect()))


def test_csv_events_bound_by_header(spark, tmp_path):
    path = tmp_path / "events.csv"
    lines = EDGE_LOG.strip().splitlines()
    header = lines[0].split(",")
    order = list(reversed(header))
    with open(path, "w") as fh:
        fh.write(",".join(order) + "\n")
        for line in lines[1:]:
            vals = dict(zip(header, line.split(",")))
            fh.write(",".join(vals[c] for c in order) + "\n")
    df = read_events(spark, str(path), fmt="csv")
    assert df.count() == 23 and df.where(F.col("user_id") == 11).select("price").collect()[0][0] == Decimal("-1.00")


def none(s):
    return s or None


def _python_feed(lines):
    first = {}
    for f, n, t, l in lines:
        first[f] = min(first.get(f, t), t)
    out = {}
    for f, n, t, l in lines:
        if n == 1 or t != first[f]:
            continue
        line = re.sub("^﻿", "", re.sub("\r$", "", l))
        fields = next(csv.reader([line]), [])
        if len(fields) != 9:
            continue
        et, ty, pid, cid, cc, br, pr, uid, us = fields
        ok = re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC", et) and re.fullmatch(r"-?\d+", pid) and re.fullmatch(r"-?\d+", uid)
        ok = ok and (cid == "" or re.fullmatch(r"-?\d+", cid)) and (pr == "" or re.fullmatch(r"-?\d+(\.\d{1,2})?", pr)) and ty != ""
        if not ok:
            continue
        try:
            ts = dt.datetime.strptime(et[:-4], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        out[(f, n)] = (ts, ty, int(pid), int(cid) if cid else None, none(cc), none(br), Decimal(pr) if pr else None, int(uid), none(us))
    return out


def test_names_in_a_folder(spark, tmp_path):
    from cartscope.sources import storage

    root = storage.join(str(tmp_path), "log")
    assert storage.list_names(spark, root) == []
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "1.json").write_text("{}")
    (tmp_path / "log" / "2.json").write_text("{}")
    assert sorted(storage.list_names(spark, root)) == ["1.json", "2.json"]
    assert storage.exists(spark, storage.join(root, "1.json"))
    assert not storage.exists(spark, storage.join(root, "3.json"))


def test_cohort_table_by_date_prunes_partitions(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    from cartscope.plans.cohort_reports import cohort_table_build_by_date, read_cohorts_by_date

    path = str(tmp_path / "by_date")
    whole = cohort_table_build_by_date(spark, sf_small, path)
    day = whole.agg(F.min("cart_date")).first()[0].isoformat()
    one_day = read_cohorts_by_date(spark, path, day, day)
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    pruning = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "cart_date" in pruning
    assert one_day.count() == whole.where(F.col("cart_date") == F.lit(day).cast("date")).count()
    assert whole.where(F.to_date("event_time") != F.col("cart_date")).count() == 0
