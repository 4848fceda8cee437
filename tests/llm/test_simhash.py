"""Fingerprints and their groups against a plain version that compares all pairs."""

import random

import numpy as np
import xxhash

from cartscope.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashed = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashed) > len(hashed))


def plain_groups(rows, radius=simhash.RADIUS):
    """(id, fingerprint, smallest id that can be reached), by flooding over all pairs."""
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((r[0] for r, other in zip(rows, group) if other == g and r[0] is not None), default=None) for g in set(group)}
    return sorted(((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)), key=str)


def found_groups(docs):
    return sorted((tuple(r) for r in simhash.similar_fingerprints(docs).collect()), key=str)


def test_fingerprints_of_odd_texts():
    long_text = " ".join(f"w{i % 70000}" for i in range(70000))
    for text in ("", " \n", "One", "one TWO three", "a b c d", "É é a\x1cb\x85c d e f g", "a b " * 40, long_text):
        assert simhash.fingerprint(text.encode()) & (1 << 64) - 1 == plain_fingerprint(text)


def test_forest_against_all_pairs():
    rng = np.random.default_rng(1)
    for _ in range(150):
        n, radius = int(rng.integers(1, 80)), int(rng.integers(1, 6))
        prints = rng.integers(0, 1 << 63, 4, np.uint64)[rng.integers(0, 4, n)]
        for _ in range(8):
            prints = prints ^ (np.uint64(1) << rng.integers(0, 14, n).astype(np.uint64))
        shards = np.sort(rng.integers(0, 3, n))
        group = np.arange(n)
        for i in range(n):
            for j in np.flatnonzero((shards == shards[i]) & (np.bitwise_count(prints ^ prints[i]) <= radius)):
                group[group == max(group[i], group[j])] = min(group[i], group[j])
        assert (simhash.Forest(shards, prints, radius).groups() == group).all()


def test_linked_fingerprints_share_a_shard(spark):
    rng = random.Random(2)
    for count in (10, 10**7, 10**9):  # more fingerprints, more pieces
        pairs = []
        for _ in range(200):
            a = rng.getrandbits(64)
            b = a
            for bit in rng.sample(range(64), simhash.RADIUS):
                b ^= 1 << bit
            pairs.append((np.uint64(a).astype(np.int64).item(), np.uint64(b).astype(np.int64).item()))
        keys = simhash.shard_keys(count, simhash.RADIUS)
        of = {r[0]: r[1:] for r in spark.createDataFrame([(x,) for pair in pairs for x in pair], "node long").select("node", *keys).collect()}
        assert all(any(x == y for x, y in zip(of[a], of[b])) for a, b in pairs)


def test_groups(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(3)
    rows = [(None, "no id"), (90, None), (91, " "), (92, "no id")]
    for i in range(80):
        words = [f"w{rng.randint(0, 999)}" for _ in range(60)] if i % 4 == 0 else words[:-1] + ["end"]
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain_groups(rows)
    assert len({group for _, _, group in want}) < 60
    assert found_groups(docs) == want
    monkeypatch.setattr(simhash, "TREE", 3)  # shards are then searched in pairs of blocks
    assert found_groups(docs) == want
    assert found_groups(odd_docs) == plain_groups([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert found_groups(no_docs) == []
