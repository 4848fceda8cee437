"""Exact deduplication by a tree merge of sorted digest runs.

Each scan task sorts the digests of its texts into a run. In every round,
``fan_in`` neighbouring runs meet and are merged into one longer run, so that
after a logarithmic number of rounds one run is left per digest range. Equal
texts collapse at every level: a run never holds a digest twice, so a text
with any number of copies costs one row per run, not one per copy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartscope.llm.common import ASCII_SPACE, map_batches, whole_text, without_rows, written
from cartscope.sources.tables import read_table

FAN_IN = 8
RUN_SCHEMA = "run long, digest long, sha binary, keep_id long, copies long"


def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse neighbours with one digest into one row with the first (smallest) id.

    A 64-bit digest orders the rows; two rows are taken for equal only if
    their SHA-256 agrees as well. Input is read as a stream, and the last
    group is carried over to the next batch.
    """
    carry = None
    for batch in batches:
        table = pa.Table.from_arrays(batch.columns, names=batch.schema.names)  # without what the plan knows about nulls
        if carry is not None:
            table = pa.concat_tables([carry, table])
        if not table.num_rows:
            continue
        changed = [pc.not_equal(table[c].combine_chunks()[1:], table[c].combine_chunks()[:-1]).to_numpy(zero_copy_only=False) for c in ("run", "digest", "sha")]
        starts = np.flatnonzero(np.concatenate([[True], changed[0] | changed[1] | changed[2]]))
        copies = np.add.reduceat(table["copies"].to_numpy(), starts)
        merged = table.take(starts).set_column(4, "copies", pa.array(copies))
        carry = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).combine_chunks().to_batches()
    if carry is not None:
        yield from carry.combine_chunks().to_batches()


def _merged(rows: DataFrame) -> DataFrame:
    order = ["run", "digest", "sha", F.col("keep_id").asc_nulls_last()]
    return map_batches(rows.sortWithinPartitions(*order), merge_sorted, RUN_SCHEMA)


def digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: its id, scan run, and digests of the text with white space evened out."""
    text = F.regexp_replace(whole_text(text_column), ASCII_SPACE, " ")
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.spark_partition_id().cast("long").alias("run"),
        F.xxhash64(text).alias("digest"),
        F.unhex(F.sha2(text, 256)).alias("sha"),
    )


def smallest_ids(rows: DataFrame, fan_in: int = FAN_IN) -> tuple[DataFrame, DataFrame]:
    """The runs of the scan tasks, and the one table they merge into.

    Both have a row per digest and run: the smallest id and the number of copies.
    """
    leaves = _merged(rows.select("run", "digest", "sha", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("copies")))
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    top = leaves
    while runs > 1:
        runs = -(-runs // fan_in)
        ranges = F.shiftright("digest", 48)  # digest ranges merge side by side
        top = _merged(top.withColumn("run", F.floor(F.col("run") / fan_in)).repartition("run", ranges))
    return leaves, top


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """Find texts that are equal once runs of white space count as one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256``.
    A missing text equals an empty one. A missing id counts as the largest.
    Of repeated rows with the same id and text, one is kept. An empty table
    gives an empty result; other columns are ignored.
    """
    rows = written(digests(docs, id_column, text_column), "digests")
    leaves, top = smallest_ids(rows, fan_in)
    # Answers go back down the tree: to each run first, then to its rows, so no task gets all copies of a text.
    groups = top.where("copies > 1").select("digest", "sha", "keep_id", F.col("copies").alias("group_size"))
    answers = leaves.select("run", "digest", "sha").join(groups, ["digest", "sha"])
    found = rows.join(answers, ["run", "digest", "sha"], "left")
    single = F.col("group_size").isNull()
    first = F.row_number().over(Window.partitionBy("digest", "sha", "doc_id").orderBy("run")) == 1
    return found.select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (single | (F.col("doc_id").eqNullSafe(F.col("keep_id")) & first)).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def without_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged."""
    marks = exact_copies(docs, id_column, text_column).where("not kept")
    marks = marks.select(F.col("doc_id").alias("drop_id"), F.col("text_sha256").alias("drop_key"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("repeated"))
    text_sha = F.sha2(F.regexp_replace(whole_text(text_column), ASCII_SPACE, " "), 256)
    return without_rows(docs, written(marks, "copies"), id_column, text_sha)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all rows of ``documents``."""
    return exact_copies(read_table(spark, data_dir, "documents"))
