"""The feed path: CSV splitting, merging deliveries and streaming ingest."""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartscope.operators.audience import open_cart_audience
from cartscope.plans import cohort_reports
from cartscope.sources.tables import EVENT_COLUMNS, read_events, read_table
from cartscope.streaming.feed_stream import ingest_stream, read_ingested

HEADER = ",".join(EVENT_COLUMNS)
AT = dt.datetime(2019, 12, 1, 10)


def test_events_from_csv_with_doubled_quotes(spark, tmp_path):
    path = tmp_path / "events.csv"
    path.write_text(HEADER + '\n2019-12-01 10:00:00 UTC,view,1,2,,"a, ""b"" c",3.50,4,s\n')
    assert read_events(spark, str(path), "csv").first().brand == 'a, "b" c'


def test_many_cut_offs(spark):
    n = 20_000
    slots = spark.range(n).select(F.col("id").alias("slot_id"), F.expr("timestamp_ntz'2019-12-01 00:00:00' + make_dt_interval(0, 0, id)").alias("as_of"), F.lit(24).alias("active_within_hours"))
    start = dt.datetime(2019, 12, 1)
    rows = [(start + dt.timedelta(minutes=100), "cart"), (start + dt.timedelta(minutes=500), "purchase")]
    events = spark.createDataFrame([(t, kind, 1, 7) for t, kind in rows], "event_time timestamp_ntz, event_type string, product_id long, user_id long")
    assert sorted(r.slot_id for r in open_cart_audience(events, slots).collect()) == list(range(100, 500))


@pytest.mark.parametrize("removed", [True, False])
def test_profile_of_an_empty_cohort(spark, sf_small, tmp_path, removed):
    events = read_table(spark, sf_small, "shop_events")
    events.where(F.lit(removed) | (F.col("event_type") != "remove_from_cart")).write.parquet(str(tmp_path / "shop_events.parquet"))
    row = {r.group_type: r for r in cohort_reports.cohort_profile(spark, str(tmp_path)).collect()}["C"]
    assert (row.units > 0 and row.share > 0) if removed else (row.units == 0 and row.share is None)
