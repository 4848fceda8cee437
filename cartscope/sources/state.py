"""Keyed tables that are kept current by adding to them."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartscope.sources import storage

# So many folders of equal size are merged into one.
FAN_IN = 8


class StateTable:
    """A table with one row per key, to which numbered batches of rows are added.

    ``merge`` names the columns that aren't part of the key, each with the aggregate that makes one value of
    several (a sum, a minimum, any). It must not matter in which order or grouping rows are merged.

    A batch only writes its own rows, into the folder ``<batch>-<batch>``. Every ``FAN_IN`` such folders are
    merged into one, every ``FAN_IN`` of these into a larger one, and so on: over n batches a row is written
    some log(n) times, and a reader finds few folders. Folders are never changed once complete, except that
    a batch that is added again after a failure replaces its own. Merged folders leave those they were made
    of in place; a retention job may remove them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Mapping[str, Callable[[str], Column]]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge
        self.keys = [name for name in StructType.fromDDL(schema).names if name not in merge]

    def _folder(self, first: int, last: int) -> str:
        return storage.join(self.path, f"{first}-{last}")

    def _complete(self) -> list[tuple[int, int]]:
        found = [tuple(map(int, name.split("-"))) for name in storage.list_names(self.spark, self.path) if name.replace("-", "").isdigit()]
        return [span for span in found if storage.exists(self.spark, storage.join(self._folder(*span), "_SUCCESS"))]

    def _stored(self, first: int, last: int) -> DataFrame:
        """Rows of the batches from ``first`` to ``last``, read from as few folders as hold them."""
        inside = sorted((a, -b) for a, b in self._complete() if first <= a and b <= last)
        folders, covered = [], first - 1
        for a, minus_b in inside:
            if a > covered:
                folders.append(self._folder(a, -minus_b))
                covered = -minus_b
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _merged(self, rows: DataFrame) -> DataFrame:
        if not self.merge:
            return rows.select(*self.keys).distinct()
        return rows.groupBy(*self.keys).agg(*[merge(name).alias(name) for name, merge in self.merge.items()])

    def next_batch(self) -> int:
        """The number after that of the last complete batch."""
        return max((last for _, last in self._complete()), default=-1) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """The table, or what it was before batch number ``before``."""
        return self._merged(self._stored(0, (self.next_batch() if before is None else before) - 1))

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Merge ``rows`` into the table as batch number ``batch`` and return them as they were stored."""
        self._merged(rows).write.mode("overwrite").parquet(self._folder(batch, batch))
        size = FAN_IN
        while (batch + 1) % size == 0:
            first = batch + 1 - size
            if (first, batch) not in self._complete():
                self._merged(self._stored(first, batch)).write.mode("overwrite").parquet(self._folder(first, batch))
            size *= FAN_IN
        return self.spark.read.schema(self.schema).parquet(self._folder(batch, batch))


def any_true(column: str) -> Column:
    return F.bool_or(column)


def all_values(column: str) -> Column:
    """The distinct values of arrays."""
    return F.array_distinct(F.flatten(F.collect_list(column)))
