"""Quality rules for documents and for the hosts they come from.

Each document is held against fixed rules. Failures are then counted by host,
and each host's failure rate is shrunk towards the rate of all hosts with a
beta prior fitted to the hosts themselves, so that a host with three documents
is not judged on three documents alone. Hosts whose shrunk rate is too high
take their remaining documents with them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartscope.llm.common import map_columns, share_code, whole_text, written
from cartscope.sources.tables import read_table

MIN_WORDS = 10
WINDOW = 5  # words in a repeated passage
MAX_REPEAT_PERCENT = 20
SYMBOLS = "#*$%&|<>"
# A host is rejected if this share of its documents is expected to fail.
MAX_HOST_FAILURE = 0.5

BLANKS = " \t\n\v\f\r"
COUNTS_SCHEMA = "doc_id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], width: int = WINDOW) -> int:
    """Number of words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            covered[i : i + width] = covered[j : j + width] = b"\x01" * width
    return sum(covered)


def repeated_lines(text: str) -> int:
    """Number of lines with a word that equal an earlier line."""
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0
    full = [line for line in lines if line.strip(BLANKS)]
    return len(full) - len(set(full))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated passages."""
    words = text.encode().split()  # bytes split at ASCII white space only
    return len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), repeated_lines(text), repeated_words(words)


def _count_all():
    def work(ids, hosts, texts):
        return [ids, hosts, *(zip(*map(text_counts, texts)) if texts else [[]] * 5)]

    return work


@F.pandas_udf(T.BooleanType())
def fails_rules(texts: pd.Series) -> pd.Series:
    """:func:`base_failed` straight from the text."""
    split = [text.encode().split() for text in texts]
    return pd.Series([len(w) < MIN_WORDS or 100 * repeated_words(w) > MAX_REPEAT_PERCENT * len(w) for w in split], dtype=bool)


def base_failed() -> Column:
    """The document rules: too short, or too much repetition."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def host_verdicts(rows: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Shrunk failure rate per host, from rows with ``host`` and ``base_failed``.

    The prior Beta(a, b) has the mean and variance of the hosts' failure rates
    (method of moments; the part of the variance that chance explains is taken
    off). A host's rate becomes ``(failures + a) / (documents + a + b)``.
    """
    hosts = rows.where("host is not null").groupBy("host").agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    hosts = written(hosts, "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("var"), F.avg(1 / F.col("n_docs")).alias("inv")).first()
    mean = min(max(prior["mean"] or 0.0, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    # What hosts differ by beyond the noise of their own sample sizes; the less, the stronger the prior.
    between = min(max(prior["var"] - chance * (prior["inv"] or 0.0), chance / 1000), chance * 0.99)
    strength = chance / between - 1
    shrunk = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.select("host", "n_docs", "n_failed", shrunk.alias("failure_rate"), (shrunk > max_failure).alias("host_rejected"))


def _counted(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    picked = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(host_column).cast("string").alias("host"), whole_text(text_column).alias("text"))
    return written(map_columns(picked, _count_all, COUNTS_SCHEMA).withColumn("base_failed", base_failed()), "rule-counts")


def judge_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", max_failure: float = MAX_HOST_FAILURE
) -> DataFrame:
    """Rule counts and verdict per document.

    Returns ``doc_id``, the five counts, ``base_failed``, the host's
    ``host_failure_rate`` and ``kept``. A missing text has no words and fails;
    a document without a host is judged on its own counts alone. Repeated rows
    are judged one by one. An empty table gives an empty result.
    """
    rows = _counted(docs, id_column, text_column, host_column)
    verdicts = written(host_verdicts(rows, max_failure), "host-verdicts")
    judged = rows.join(verdicts.select("host", "failure_rate", "host_rejected"), "host", "left")
    return judged.select(
        "doc_id",
        *["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
        F.col("failure_rate").alias("host_failure_rate"),
        (~F.col("base_failed") & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
    )


def passing_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source", max_failure: float = MAX_HOST_FAILURE
) -> DataFrame:
    """``docs`` without the rows that the document rules or their host's verdict reject, all columns unchanged.

    Texts are read twice instead of being shuffled: once to judge the hosts,
    once to keep the rows that pass.
    """
    verdicts = host_verdicts(_counted(docs, id_column, text_column, host_column), max_failure)
    rejected = written(verdicts.where("host_rejected").select(F.col("host").alias("__host")), "rejected-hosts")
    share_code(docs.sparkSession)
    passing = docs.where(~fails_rules(whole_text(text_column)))
    return passing.join(rejected, passing[host_column].cast("string") == rejected["__host"], "left_anti")


def document_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdicts for all ``documents``, with ``source`` as the host."""
    return judge_documents(read_table(spark, data_dir, "documents"))
