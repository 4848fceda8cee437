"""Ranked search against a plain version that scores every document."""

import math
import random
import re

from cartscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def plain_ranks(docs, queries, top):
    terms = [(doc, plain_terms(text)) for doc, text in docs]
    matched, length = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    ranks = []
    for item, query in queries:
        scores = []
        for doc, found in terms:
            score = 0
            for term in plain_terms(query):
                if term in found:
                    df = sum(term in t for _, t in terms)
                    weight = math.floor(1000 * math.log((2 * matched + 2) / (2 * df + 1)))
                    damping = 75 + 25 * len(found) * matched // length
                    score += weight * (1_000_000_000 * found.count(term) // (1000 * found.count(term) + 12 * damping))
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        ranks += [(item, i, None if doc == math.inf else doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(ranks, key=str)


def found_ranks(docs, queries, top):
    return sorted((tuple(r) for r in ranked_search.ranked_documents(docs, queries, top).collect()), key=str)


def test_terms():
    for text in ("", "A-b_C9 É漢字 x\x85y\x7fz{q}", "don't @HOME [1]", "\x00"):
        assert [term.decode() for term in ranked_search.terms(text.encode())] == plain_terms(text)


def test_ranks_equal_those_of_all_scores(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 40)
    rng = random.Random(5)
    word = lambda: f"W{int(rng.paretovariate(0.6)) % 300}"  # a few words are in most documents
    rows = [(i if i % 50 else None, " ".join(word() for _ in range(rng.randint(0, 60)))) for i in range(600)]
    rows += [(i + 1000, text) for i, text in rows[:200] if i is not None] + [(2000, None), (2001, "-")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    asked = [(i, " ".join(word() for _ in range(rng.randint(1, 12)))) for i in range(40)] + [(40, None), (41, "absent"), (None, "w1 w1 w2")]
    queries = spark.createDataFrame([*asked, asked[0]], "item_id long, text string")
    for top in (3, 20):
        assert found_ranks(docs, queries, top) == plain_ranks(rows, asked, top)
    monkeypatch.setattr(ranked_search, "QUERIES", 9)  # several passes
    assert found_ranks(docs, queries, 3) == plain_ranks(rows, asked, 3)
    odd = [(r.doc_id, r.text) for r in odd_docs.collect()]
    assert found_ranks(odd_docs, queries.withColumn("score", queries["item_id"]), 5) == plain_ranks(odd, asked, 5)
    assert found_ranks(no_docs, queries, 3) == [] and found_ranks(docs, queries.limit(0), 3) == []


def test_accumulators_stop_early():
    docs = [(i, b"common " * 3 + (b"rare" if i < 30 else b"other")) for i in range(2000)]
    numbers = {b"common": 0, b"rare": 1}
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*docs)], ["doc_id", "text"])
    (row,) = next(ranked_search.index_blocks(numbers)(iter([batch]))).to_pylist()
    block = ranked_search.Block(row, 2000, 8000)
    found, _ = block.search([(1, 4000), (0, 1)], 20, 0)
    assert sorted(found) == list(range(30))  # none of the other 1,970 got an accumulator
