"""Quality classifier: boosted trees over statistics of the document text."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.llm.common import few_by_hash, held_out, map_columns, whole_text, written
from cartscope.llm.host_rules import repeated_lines, repeated_words
from cartscope.llm.trees import Trees, fit_trees
from cartscope.sources.tables import read_table

FOLDS, HELD_FOLD = 5, 0
MAX_TRAINING_ROWS = 20_000
GOOD_FROM = 0.3

# Groups of byte values; all bytes above 127 belong to letters and signs outside ASCII.
BYTE_GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\v\f", b"\n", b".", b",;:", b"!?", b"'\"()-", b"#*$%&|<>", b"@/\\_=+{}[]~^`", bytes(range(128, 256))]
_GROUP = np.zeros((256, len(BYTE_GROUPS)))
for _i, _members in enumerate(BYTE_GROUPS):
    _GROUP[list(_members), _i] = 1
N_STATISTICS = len(BYTE_GROUPS) + 9


def text_statistics(text: str) -> list[float]:
    """Shares of byte groups, and measures of length, repetition and variety. All 0 for an empty text."""
    data = text.encode()
    words = data.split()
    if not words:
        return [0.0] * N_STATISTICS
    n = len(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _GROUP / len(data)
    counts = Counter(words)
    lines = text.count("\n") + 1
    lengths = len(data) / n
    return [
        *shares.tolist(),
        *[float(np.log1p(n)), lengths, n / lines, len(counts) / n, len(counts) / n**0.5],
        max(counts.values()) / n,
        repeated_lines(text) / lines,
        repeated_words(words) / n,
        max(map(len, words)) / 100,
    ]


def _measure_all():
    def work(ids, texts):
        return [ids, [text_statistics(text) for text in texts]]

    return work


def _score_all(model: Trees):
    def start():
        def work(ids, held, rows):
            scores = model.score(np.array(rows, float).reshape(len(rows), N_STATISTICS))
            return [ids, held, scores, (scores >= GOOD_FROM).astype(np.int32)]

        return work

    return start


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Learn from labelled documents which texts are good, and score all of them.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). A fifth of the ids is
    held out of the fit; of the rest, up to ``max_rows`` labelled rows are
    used, picked by a hash of the id. Returns ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.3 on). A missing text is
    scored as an empty one, a missing id is never held out, repeated rows give
    repeated results, and an empty table gives an empty result.
    """
    picked = docs.select(F.col(id_column).cast("long"), whole_text(text_column))
    measured = written(map_columns(picked, _measure_all, "doc_id long, statistics array<double>"), "text-statistics")
    known = labels.where("quality in (0, 1)").select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
    picked_ids = F.broadcast(few_by_hash(known.where(~held_out("doc_id", FOLDS, HELD_FOLD)), "doc_id", max_rows))
    training = measured.join(picked_ids, "doc_id").select("statistics", "label", F.xxhash64("doc_id").alias("pick"))
    sample = training.orderBy("pick", "statistics").limit(max_rows).collect()
    model = fit_trees(np.array([row["statistics"] for row in sample], float).reshape(-1, N_STATISTICS), np.array([row["label"] for row in sample], float))
    scored = measured.select("doc_id", held_out("doc_id", FOLDS, HELD_FOLD).alias("held_out"), "statistics")
    return map_columns(scored, _score_all(model), "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
