"""A document corpus made ready for training, stage by stage.

Every stage gets the documents that the one before it kept, written as Parquet
in between, and all but the last return documents with the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cartscope.llm import exact_dedup, host_rules, near_dedup, packing, secret_scan
from cartscope.llm.common import written
from cartscope.sources.tables import read_table


def keep_passing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return host_rules.passing_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that are alike."""
    return near_dedup.without_near_copies(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut secrets out of the texts."""
    return secret_scan.without_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("quality rules", keep_passing),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
