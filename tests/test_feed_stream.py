"""Keyed state and the streaming aggregates kept in it, on small made-up deliveries."""

import datetime as dt
import os

from pyspark.sql import functions as F
from cartscope.sources.state import FAN_IN, StateTable, all_values, any_true


def test_state_adds_up_and_rewrites_little(spark, tmp_path):
    merge = {"n": F.sum, "seen": any_true, "times": all_values}
    table = StateTable(spark, str(tmp_path / "state"), "key int, n bigint, seen boolean, times array<int>", merge)
    assert table.read().collect() == [] and table.next_batch() == 0
    batches = 2 * FAN_IN + 1
    for i in range(batches):
        rows = spark.createDataFrame([(i % 3, 1, i == 4, [i]), (i % 3, 1, None, [i]), (None, 1, False, [])], table.schema)
        table.add(rows, i)
        if i == FAN_IN - 1:  # the same batch again, as after a failure
            table.add(rows, i)
    got = {r.key: (r.n, r.seen, sorted(r.times)) for r in table.read().collect()}
    assert got == {
        **{k: (2 * len(range(k, batches, 3)), k == 1, list(range(k, batches, 3))) for k in range(3)},
        None: (batches, False, []),
    }
    assert {r.key: r.n for r in table.read(before=4).collect()} == {0: 4, 1: 2, 2: 2, None: 4}
    merged = {name for name in os.listdir(table.path) if len(set(name.split("-"))) > 1}
    assert merged == {f"0-{FAN_IN - 1}", f"{FAN_IN}-{2 * FAN_IN - 1}"}
    assert len(table.read().inputFiles()) < len(spark.read.parquet(*[os.path.join(table.path, f"{i}-{i}") for i in range(batches)]).inputFiles())


def day(n, hour=0):
    return dt.datetime(2019, 12, n, hour)
