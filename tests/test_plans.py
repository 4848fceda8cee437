"""Plan shape checks: no job pairs every row with every row, and the funnels
and the profile count distinct keys without copying rows per counted column."""

import inspect
import re

import pytest

from cartscope.plans import (
    brand_reports,
    cohort_reports,
    competition_reports,
    event_reports,
    price_reports,
    recovery_reports,
    shopper_reports,
    time_reports,
)
from cartscope.plans.common import load_clean

MODULES = (brand_reports, cohort_reports, competition_reports, event_reports, price_reports, recovery_reports, shopper_reports, time_reports)

# Jobs stated in SQL: a function ``name`` beside a constant ``NAME_SQL``.
JOBS = sorted(
    (module.__name__.rsplit(".", 1)[1], name)
    for module in MODULES
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and hasattr(module, f"{name.upper()}_SQL")
)
BY_NAME = {m.__name__.rsplit(".", 1)[1]: m for m in MODULES}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,job", JOBS, ids=[j for _, j in JOBS])
def test_no_pairing_of_all_rows(spark, sf_small, module, job):
    plan = physical_plan(getattr(BY_NAME[module], job)(spark, sf_small))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_funnel_counts_without_expand(spark, sf_small):
    for job in (event_reports.funnel_report, event_reports.funnel_dropoff_by_daypart, event_reports.dataset_profile):
        assert "Expand" not in physical_plan(job(spark, sf_small)), job.__name__


def test_reminder_backtest_deals_sorted_rows_over_all_partitions(spark, sf_small):
    assert "REPARTITION_BY_NUM" in physical_plan(recovery_reports.reminder_backtest(spark, sf_small))


def test_cleaning_holds_no_rows_in_scan_tasks(spark, sf_small):
    _, shuffle, below = physical_plan(load_clean(spark, sf_small)).partition("REPARTITION_BY_COL")
    assert shuffle and "Aggregate" not in below


@pytest.mark.parametrize("job", ["cart_purchase_event_ratio", "dataset_profile", "event_sample", "daily_funnel_trend", "hourly_funnel"])
def test_scan_tasks_hold_no_rows_to_find_repeats(spark, sf_small, job):
    plan = physical_plan(getattr(event_reports, job)(spark, sf_small))
    _, shuffle, below = plan.rpartition("REPARTITION_BY_COL")
    assert shuffle and "Aggregate" not in below.partition("FileScan")[0]


def test_carts_are_not_copied_for_each_day_of_the_window(spark, sf_small):
    plan = physical_plan(cohort_reports.conversion_within_days(spark, sf_small))
    copied = re.findall(r"Generate .*?Filter ([^\n]*)", plan, re.DOTALL)
    assert all("= purchase)" in rows for rows in copied)
