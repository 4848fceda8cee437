"""Helpers shared by the text operators."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

import cartscope
from cartscope.session import checkpoint_dir
from cartscope.sources.storage import join as join_path

# White space: the space and the controls from tab to carriage return.
ASCII_SPACE = r"[\x20\x09-\x0D]+"

BROADCAST_ROWS = 500_000  # tables of a few ids and hashes are sent to all tasks up to this many rows, some 50 MB

_SHARED: set[str] = set()  # applications whose executors have the package


def whole_text(column: str = "text") -> Column:
    """The text column as a string; a missing text counts as an empty one."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def share_code(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that it need not be installed there."""
    app = spark.sparkContext.applicationId
    if app not in _SHARED:
        package = Path(cartscope.__file__).parent
        archive = shutil.make_archive(tempfile.mkdtemp(prefix="code-") + "/" + package.name, "zip", package.parent, package.name)
        spark.sparkContext.addPyFile(archive)
        _SHARED.add(app)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand in the tasks."""
    share_code(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_columns(df: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Run Python over the columns of ``df``, batch by batch inside Spark tasks.

    ``start()`` is called once per task and returns a function that takes one
    list per input column and returns one list (or numpy array) per output
    column of ``schema``. Only one batch is held at a time.
    """
    out = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            columns = work(*[column.to_pylist() for column in batch.columns])
            yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return map_batches(df, run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    This cuts the lineage on storage that outlives executors, and tells Spark
    the true size of the table, so that its own threshold picks the join.
    """
    path = join_path(checkpoint_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """True for rows kept out of every fit: the checksum of the id as text picks the fold."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def few_by_hash(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """About ``most`` of the rows, or all if there are no more, picked by a hash of the id.

    They are counted first, so the tasks together hand on little more than that, however many there are.
    """
    steps = 1 << 30
    share = most / max(rows.count(), 1)
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(id_column), F.lit(steps)) < int(share * steps))


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """A written table of ids, sent to all tasks if it has few rows, so that the texts it is joined with stay where they are.

    A larger one is left to Spark, which then deals both sides by the key.
    """
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def without_rows(docs: DataFrame, marks: DataFrame, id_column: str, key: Column) -> DataFrame:
    """``docs`` without the rows in the written table ``marks``, all columns unchanged.

    A mark names a row by ``drop_id`` and ``drop_key``, the value of ``key``.
    If it is ``repeated``, the row that stays has the same two, and one of
    them is kept.
    """
    same = lambda m: docs[id_column].cast("long").eqNullSafe(m["drop_id"]) & (key == m["drop_key"])
    marks = broadcast_if_small(marks)
    repeated = marks.where("repeated").select("drop_id", "drop_key").distinct()
    dropped = marks.where("not repeated").select("drop_id", "drop_key")
    rest = docs.join(dropped, same(dropped), "left_anti")
    if repeated.isEmpty():
        return rest
    own = f"key-{uuid.uuid4().hex}"  # no column of the documents has this name
    once = docs.join(repeated, same(repeated), "left_semi").withColumn(own, key).dropDuplicates([id_column, own]).drop(own)
    return rest.join(repeated, same(repeated), "left_anti").unionByName(once)
