"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

A fingerprint has 64 bits; each is the majority vote of the hashes of the text's
four-word shingles. Two fingerprints that differ in at most ``radius`` bits are
linked, and groups are the connected components of all links.

Fingerprints are dealt into shards that agree in some of their bits: cut into
more pieces than bits may differ, two linked fingerprints agree in the remaining
pieces, so they meet in a shard. A shard is searched by a tree whose children
are keyed by their distance to the parent; by the triangle inequality only edges
within the radius can lead to a neighbour. Links are never listed: a shard
returns one row for each fingerprint that is linked, naming the first of its group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.llm.common import map_batches, map_columns, written
from cartscope.llm.links import components
from cartscope.sources.tables import read_table

WIDTH = 4  # words in a shingle
SEED = 42
BITS = 64
RADIUS = 4  # bits that linked fingerprints may differ in
SHARD = 64  # fingerprints in a shard on average; pieces are added as the corpus grows
TREE = 1 << 16  # fingerprints in one block of a shard; larger shards are searched by pairs of blocks
AT_ONCE = 1 << 15  # comparisons held in memory together
FIRST = 64  # fingerprints searched before the rest; in a crowded shard their links already join most others
VOTES = 255  # rows that a byte can count
LINK_SCHEMA = "node long, pivot long"


def fingerprint(text: bytes) -> int:
    """Majority vote of the shingles' hashes, bit by bit; 0 for a text without words."""
    words = text.lower().split()  # lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - WIDTH + 1)
    starts, stops = [0, *ends[: n - 1].tolist()], (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashed = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, VOTES * VOTES):
        votes = np.unpackbits(hashed[at : at + VOTES * VOTES].view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        # Eight bits are counted in one addition, as the bytes of a number.
        counted = np.add.reduceat(votes, np.arange(0, len(votes), VOTES), axis=0)
        ones += counted.view(np.uint8).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (each the smallest index of its group) after linking ``a`` with ``b``."""
    while len(a):
        a, b = label[a], label[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label != (above := label[label])).any():
            label = above
    return label


class Forest:
    """One Burkhard-Keller tree per shard, for many shards at once."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        self.parent, edge = np.full(len(prints), -1), np.zeros(len(prints), np.int64)
        left, group, self.roots = np.arange(len(prints)), shards, None
        while len(left):
            order = np.argsort(group, kind="stable")
            left, group = left[order], group[order]
            first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            heads = np.repeat(left[first], np.diff(first, append=len(left)))
            if self.roots is None:
                self.roots = np.empty(len(prints), np.int64)
                self.roots[left] = heads
            left, heads = left[left != heads], heads[left != heads]
            distance = _distance(prints[left], prints[heads])
            self.parent[left], edge[left] = heads, distance
            group = heads * (BITS + 1) + distance
        below = np.flatnonzero(self.parent >= 0)
        slots = self.parent[below] * (BITS + 1) + edge[below]
        order = np.argsort(slots, kind="stable")
        self.children, self.slots = below[order], slots[order]
        near = below[edge[below] <= radius]
        self.label = _merged(np.arange(len(prints)), near, self.parent[near])

    def _alike_below(self) -> np.ndarray:
        """Nodes whose whole subtree is already in one group."""
        alike = np.ones(len(self.prints), bool)
        up = self.parent[self.children[self.label[self.children] != self.label[self.parent[self.children]]]]
        while len(up):
            up = np.unique(up)
            up = up[alike[up]]
            alike[up] = False
            up = self.parent[up]
            up = up[up >= 0]
        return alike

    def groups(self) -> np.ndarray:
        """First member of the group of each fingerprint, by all links within the shards."""
        at, more = 0, FIRST
        while at < len(self.prints):
            alike = self._alike_below()
            query = np.arange(at, min(at + more, len(self.prints)))
            at, more = at + more, min(2 * more, AT_ONCE)
            open_ = [(query, self.roots[query])]
            while open_:
                query, node = open_.pop()
                if len(query) > AT_ONCE:
                    half = len(query) // 2
                    open_ += [(query[:half], node[:half]), (query[half:], node[half:])]
                    continue
                todo = ~(alike[node] & (self.label[node] == self.label[query]))
                query, node = query[todo], node[todo]
                distance = _distance(self.prints[query], self.prints[node])
                near = distance <= self.radius
                self.label = _merged(self.label, query[near], node[near])
                base = node * (BITS + 1)
                low = np.searchsorted(self.slots, base + np.maximum(distance - self.radius, 0))
                found = np.searchsorted(self.slots, base + np.minimum(distance + self.radius, BITS), "right") - low
                if total := found.sum():
                    place = np.arange(total) - np.repeat(np.cumsum(found) - found, found)
                    open_.append((np.repeat(query, found), self.children[np.repeat(low, found) + place]))
        return self.label


def shard_links(radius: int):
    """Links of each shard; rows come sorted by ``shard``, and only whole shards are searched."""

    def search(shards: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        first = Forest(shards, prints.view(np.uint64), radius).groups()
        linked = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[first[linked]])], ["node", "pivot"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            held.append(tuple(column.to_numpy() for column in batch.columns))
            if sum(len(shards) for shards, _ in held) >= TREE:
                shards, prints = map(np.concatenate, zip(*held))
                whole = np.searchsorted(shards, shards[-1])
                if whole:
                    yield search(shards[:whole], prints[:whole])
                held = [(shards[whole:], prints[whole:])]
        if held:
            yield search(*map(np.concatenate, zip(*held)))

    return run


def shard_keys(count: int, radius: int) -> list[Column]:
    """Keys of the shards that a fingerprint belongs to, one for each choice of pieces that may agree."""
    pieces = radius + 1
    while pieces < BITS and count / SHARD > 2 ** (BITS * (pieces - radius) // pieces):
        pieces += 1
    cuts = [BITS * i // pieces for i in range(pieces + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, pieces - radius)):
        mask = sum(chosen)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(signed).cast("long"))))
    return keys


def find_links(nodes: DataFrame, radius: int) -> DataFrame:
    """Links that connect all groups of fingerprints (``node``) with at most ``radius`` differing bits."""
    keyed = nodes.select("node", F.explode(F.array(*shard_keys(nodes.count(), radius))).alias("key"))
    # A shard that is too large for one tree is searched once for each pair of its blocks.
    large = keyed.groupBy("key").agg(F.ceil(F.count("*") / TREE).cast("int").alias("blocks")).where("blocks > 1")
    own = F.expr("pmod(xxhash64(node), blocks)")
    met = F.transform(F.expr("sequence(0, blocks - 1)"), lambda other: F.xxhash64("key", F.least(own, other), F.greatest(own, other)))
    met = F.filter(met, lambda pair: pair != F.xxhash64("key", own, own))
    dealt = keyed.join(large, "key", "left").select("node", F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(met)).alias("shard"))
    ordered = dealt.select("shard", "node").repartition("shard").sortWithinPartitions("shard", "node")
    return map_batches(ordered, shard_links(radius), LINK_SCHEMA)


def _fingerprints():
    return lambda ids, texts: [ids, [fingerprint(text) for text in texts]]


def similar_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", radius: int = RADIUS) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that can be reached over links,
    its own included. Texts without words, missing ones among them, have the
    fingerprint zero, which is linked like any other; texts of fewer than four
    words are one shingle. Repeated rows stay and share a group. A missing id is
    never the smallest; a group without any id has none. An empty table gives an
    empty result; other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary").alias("text"))
    rows = written(map_columns(texts, _fingerprints, "doc_id long, node long"), "fingerprints")
    nodes = written(rows.groupBy("node").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(written(find_links(nodes.select("node"), radius), "fingerprint-links"))
    rooted = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    member = written(rooted.join(least, "root").select("node", "component_id"), "fingerprint-groups")
    return rows.join(member, "node").select("doc_id", F.lpad(F.lower(F.hex("node")), 16, "0").alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar fingerprints among all ``documents``."""
    return similar_fingerprints(read_table(spark, data_dir, "documents"))
