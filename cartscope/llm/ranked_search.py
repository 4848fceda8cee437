"""Ranked lexical search of a set of queries over all documents.

Documents are indexed in blocks: a block holds, for each term of the queries, the
documents with it and how often it occurs. Every block answers every query term
by term, rarest first. A document gets an accumulator when it first matches, but
only while the terms left could still lift a new one to the best ``top``; after
that, the accumulators there are go on to be updated exactly. What a task has
found so far counts from the start of its next block. All arithmetic is in whole
numbers, so results don't depend on how the documents are dealt out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.llm.common import map_batches, whole_text, written
from cartscope.operators.sizing import top_k_per_group
from cartscope.sources.tables import read_table

TOP = 20
QUERIES = 5_000  # queries answered in one pass over the index; their terms are sent to the tasks
BLOCK_DOCS, BLOCK_POSTINGS = 1 << 14, 1 << 22  # a block of the index is closed at either
NO_ID = np.iinfo(np.int64).max  # stands for a missing id, which ranks behind all others
# Letters, digits and all characters beyond ASCII belong to terms; A-Z are lowered, the rest separates.
_TERM_BYTES = bytes(byte if chr(byte).isalnum() or byte >= 0x80 else 32 for byte in range(256)).lower()

INDEX_SCHEMA = "docs binary, lengths binary, bounds binary, places binary, counts binary, seen array<long>, matched long, length long"
HIT_SCHEMA = "query int, doc_id long, score long"


def terms(text: bytes) -> list[bytes]:
    """The terms of a text, in order."""
    return text.translate(_TERM_BYTES).split()


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, after one byte that names the width."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.int64)


def index_blocks(numbers: dict[bytes, int]):
    """Blocks of the index over (``doc_id``, ``text``), with the terms numbered in ``numbers``."""
    schema = pa.schema([(name, pa.binary()) for name in ("docs", "lengths", "bounds", "places", "counts")] + [("seen", pa.list_(pa.int64())), ("matched", pa.int64()), ("length", pa.int64())])

    def block(docs: list[int], lengths: list[int], found: list[list[int]], counts: list[list[int]]) -> pa.RecordBatch:
        place = np.repeat(np.arange(len(docs)), [len(f) for f in found])
        term, count = (np.fromiter((x for part in parts for x in part), np.int64, len(place)) for parts in (found, counts))
        order = np.argsort(term, kind="stable")
        seen = np.bincount(term, minlength=len(numbers))
        row = [np.array(docs, np.int64).tobytes(), _packed(np.array(lengths)), _packed(np.concatenate([[0], np.cumsum(seen)])), _packed(place[order]), _packed(count[order]), seen, len(docs), sum(lengths)]
        return pa.RecordBatch.from_arrays([pa.array([value], f.type) for value, f in zip(row, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, postings = [], 0
        for batch in batches:
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = terms(text)
                if not words:
                    continue
                counted = Counter(words)
                known = [word for word in counted if word in numbers]
                rows.append((NO_ID if doc is None else doc, len(words), [numbers[word] for word in known], [counted[word] for word in known]))
                postings += len(known)
                if len(rows) >= BLOCK_DOCS or postings >= BLOCK_POSTINGS:
                    yield block(*map(list, zip(*rows)))
                    rows, postings = [], 0
        if rows:
            yield block(*map(list, zip(*rows)))

    return run


class Block:
    """One block of the index with the impact of each posting: what a term of weight 1 adds to the document's score."""

    def __init__(self, row: dict, matched: int, length: int):
        self.docs = np.frombuffer(row["docs"], np.int64)
        self.bounds, self.places = _unpacked(row["bounds"]), _unpacked(row["places"])
        damping = 100 - 25 + 25 * _unpacked(row["lengths"]) * matched // length
        counts = _unpacked(row["counts"])
        self.impacts = 1_000_000_000 * counts // (1000 * counts + 12 * damping[self.places])
        filled = np.flatnonzero(np.diff(self.bounds))
        self.most = np.zeros(len(self.bounds) - 1, np.int64)
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.impacts, self.bounds[filled])

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.bounds[term], self.bounds[term + 1])
        return self.places[part], self.impacts[part]

    def search(self, query: list[tuple[int, int]], top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best ``top``, and their exact scores.

        ``query`` has (term, weight times its repeats), rarest first. ``least`` is
        a score that ``top`` documents are known to reach.
        """
        ahead = np.cumsum([0, *(weight * int(self.most[term]) for term, weight in reversed(query))])[::-1]  # most that a new document could still get
        score, has = np.zeros(len(self.docs), np.int64), np.zeros(len(self.docs), bool)
        held = None  # the accumulators, once no more are made
        for (term, weight), left in zip(query, ahead):
            places, impacts = self.postings(term)
            if held is None:
                if has.sum() >= top:
                    least = max(least, int(np.partition(score[has], -top)[-top]))
                if left < least:
                    held = np.flatnonzero(has)
            if held is None:
                score[places] += weight * impacts
                has[places] = True
            elif len(places) and len(held):
                at = np.minimum(np.searchsorted(places, held), len(places) - 1)
                hit = places[at] == held
                score[held[hit]] += weight * impacts[at[hit]]
        held = np.flatnonzero(has) if held is None else held
        held = held[(score[held] >= least) & (score[held] > 0)]
        return self.docs[held], score[held]


def best(docs: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` highest scores, equal ones by smaller id."""
    order = np.lexsort((docs, -scores))[:top]
    return docs[order], scores[order]


def search_blocks(queries: list[list[tuple[int, int]]], matched: int, length: int, top: int):
    """The best ``top`` documents of each query among a task's blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, matched, length)
                for i, query in enumerate(queries):
                    docs, scores = found[i]
                    more = block.search(query, top, int(scores[-1]) if len(scores) == top else 0)
                    found[i] = best(np.concatenate([docs, more[0]]), np.concatenate([scores, more[1]]), top)
        for i, (docs, scores) in enumerate(found):
            if len(docs):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(docs), i, np.int32)), pa.array(docs), pa.array(scores)], ["query", "doc_id", "score"])

    return run


def _answers(texts: DataFrame, queries: list[tuple[int | None, str]], top: int) -> DataFrame:
    """Best documents of one set of queries."""
    spark = texts.sparkSession
    counted = [Counter(terms(text.encode())) for _, text in queries]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
    index = written(map_batches(texts, index_blocks(numbers), INDEX_SCHEMA), "text-index")
    total = index.agg(F.sum("matched").alias("matched"), F.sum("length").alias("length")).first()
    matched = total["matched"] or 0
    seen = dict(index.select(F.posexplode("seen").alias("term", "n")).groupBy("term").agg(F.sum("n")).collect())  # one row per term of the queries
    weight = lambda term: math.floor(1000 * math.log((2 * matched + 2) / (2 * seen.get(term, 0) + 1)))
    plans = [sorted(((numbers[term], weight(numbers[term]) * n) for term, n in query.items()), key=lambda x: (seen.get(x[0], 0), x[0])) for query in counted]
    hits = map_batches(index.drop("seen", "matched", "length"), search_blocks(plans, matched, total["length"] or 1, top), HIT_SCHEMA)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    ranked = top_k_per_group(hits, ["query"], [F.col("score").desc(), F.col("doc_id")], top, spread_col="doc_id")
    return ranked.join(F.broadcast(names), "query").select("item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, id_column: str = "doc_id", text_column: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` best documents for each query, by a saturating term frequency times rarity.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``. A query has
    fewer rows, or none, if fewer documents score above 0. Equal scores rank by
    smaller id, a missing id last. A missing or empty text has no terms. Repeated
    documents are ranked each on its own; repeated queries are answered once.
    Empty tables give an empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).cast("binary").alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("item_id"), whole_text(query_text).alias("text")).distinct()
    parts = -(-asked.count() // QUERIES)
    result = None
    for part in range(max(1, parts)):
        some = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, parts))) == part).collect()
        answers = _answers(texts, [(row["item_id"], row["text"]) for row in some], top)
        result = answers if result is None else result.unionByName(answers)
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are closest to each ``benchmark`` item, among all of them."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
