"""Near-duplicate documents by consistent weighted sampling.

A document is the set of its five-word shingles, weighted by how often they
occur in it and, mildly, by how rare they are in all documents. Improved
consistent weighted sampling draws samples that two documents share with the
probability of their weighted Jaccard similarity. Samples are banded; documents
that meet in a band are verified on their shingles.

No band is expanded into pairs. Its documents are compared with one of them, the
pivot: the one that meets most others over all bands, which in a group of edited
copies is close to the version they stem from. Two documents that differ from the
pivot can only be similar to each other if they share much of what they differ in.
So the differences are sampled and banded in their turn, the rarer the shingle the
likelier it is drawn, and whoever meets there is compared in the next round. No two
documents are compared twice, so the rounds end. Groups are the connected components
of all links.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartscope.llm.common import broadcast_if_small, map_batches, map_columns, whole_text, without_rows, written
from cartscope.llm.links import components
from cartscope.sources.tables import read_table

WIDTH = 5  # words in a shingle
SIMILAR = 0.8
BANDS, ROWS = 10, 3  # samples are banded: ROWS of them must agree in one of BANDS; of pairs at SIMILAR, 0.08 % never meet
RARITY = 0.25  # what the rarest shingle weighs more than one in every document
COUNTERS = 1 << 18  # document frequencies are kept by a hash below this number
DIFFERENCE_BANDS, DIFFERENCE_ROWS = 40, 3  # the same for differences; of documents that share half of theirs, 0.5 % never meet
FEW = 8  # in a band of no more than these, every document is a pivot
GROUP = 50  # documents compared with a pivot in one group; more are dealt to several groups
_MIX = np.random.default_rng(20240229)
_WORD_MIX = _MIX.integers(0, 1 << 63, WIDTH, np.uint64) * np.uint64(2) + np.uint64(1)
_SAMPLE_MIX = _MIX.integers(0, 1 << 63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
# Random variables of the sampling, looked up by 16 bits of a shingle's hash: Gamma(2, 1) and the logarithm of another.
_GAMMA = _MIX.gamma(2.0, 1.0, 1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(_MIX.gamma(2.0, 1.0, 1 << 16)).astype(np.float32)
# A random value for each byte, and which bytes belong to words (all but ASCII white space).
_BYTES = _MIX.integers(0, 1 << 63, 256, np.uint64)
_IN_WORD = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_DIFFERENCE_MIX = _MIX.integers(0, 1 << 63, DIFFERENCE_BANDS * DIFFERENCE_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
BLOCK = 1024  # shingles sampled at a time


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(length - 1, b, np.uint64)])) for b in (base, pow(base, -1, 1 << 64)))


def word_hashes(data: bytes) -> np.ndarray:
    """64-bit hash of each word, for all words at once: differences of a running sum over the bytes."""
    if not data:
        return np.zeros(0, np.uint64)
    values = np.frombuffer(data, np.uint8)
    power, inverse = _powers(max(1 << 17, 1 << len(data).bit_length()))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[values]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[values] * power[: len(data)], dtype=np.uint64)])
    start, end = edges[::2], edges[1::2]
    hashed = (total[end] - total[start]) * inverse[start]
    hashed ^= hashed >> np.uint64(31)
    return hashed * np.uint64(0x94D049BB133111EB)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct five-word runs, and how often each occurs. A shorter text is one run."""
    words = word_hashes(text.encode())
    if not len(words):
        return words, np.zeros(0, np.int64)
    words ^= words >> np.uint64(29)
    n = max(1, len(words) - WIDTH + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(WIDTH, len(words))):
        total += words[i : i + n] * _WORD_MIX[i]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    total ^= total >> np.uint64(32)
    total.sort()
    first = np.flatnonzero(np.concatenate([[True], total[1:] != total[:-1]]))
    return total[first], np.diff(first, append=n)


def _counter(hashed: np.ndarray) -> np.ndarray:
    return ((hashed >> np.uint64(40)) % np.uint64(COUNTERS)).astype(np.int64)


def weights(hashed: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Weight of each shingle: damped frequency in the text times rarity in all texts."""
    return ((1 + np.log(counts)) * rarity[_counter(hashed)]).astype(np.float32)


def samples(hashed: np.ndarray, weight: np.ndarray, mix: np.ndarray = _SAMPLE_MIX) -> np.ndarray:
    """One consistent sample per row of ``mix``: the hash of the chosen shingle and its step."""
    best = np.full(len(mix), np.inf, np.float32)
    chosen = np.zeros(len(mix), np.uint64)
    every = np.arange(len(mix))
    for at in range(0, len(hashed), BLOCK):
        part, log_weight = hashed[at : at + BLOCK], np.log(weight[at : at + BLOCK])
        bits = (part * mix[:, None]).view(np.uint16).reshape(len(every), len(part), 4)
        r = _GAMMA[bits[:, :, 3]]
        offset = bits[:, :, 1] * np.float32(1 / 65536)
        step = np.floor(log_weight / r + offset)
        value = _LOG_GAMMA[bits[:, :, 2]] - r * (step - offset + 1)
        least = value.argmin(1)
        value, step = value[every, least], step[every, least]
        better = value < best
        best[better] = value[better]
        chosen[better] = (part[least] + step.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15))[better]
    return chosen


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two (sorted hashes, weights)."""
    _, left, right = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][left], b[1][right]).sum(dtype=float)
    union = a[1].sum(dtype=float) + b[1].sum(dtype=float) - shared
    return shared / union if union else 1.0


def banded(drawn: np.ndarray, bands: int) -> list[int]:
    """One hash per band of the samples."""
    rows = drawn.reshape(bands, -1)
    mixed = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for i in range(rows.shape[1]):
        mixed = (mixed ^ rows[:, i]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64).tolist()


def difference_bands(a: np.ndarray, b: np.ndarray, rarity: np.ndarray) -> list[int]:
    """Bands of the shingles that only one of two texts has, weighted by the square of their rarity."""
    apart = np.setxor1d(a, b, assume_unique=True)
    rare = (rarity[_counter(apart)] - 1) / RARITY + 1e-3
    return banded(samples(apart, rare.astype(np.float32) ** 2, _DIFFERENCE_MIX), DIFFERENCE_BANDS) if len(apart) else []


def rarities(docs: DataFrame) -> np.ndarray:
    """Weight factor by counter, from the document frequencies over all rows of ``text``.

    Each task adds up one array of fixed size. The arrays are summed in slices,
    one after the other, so no task and not the driver hold more than that,
    whatever the input.
    """
    slices = 64

    def count(batches):
        seen, n = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[_counter(shingles(text)[0])] += 1  # shingles of one text that share a counter count once
                n += 1
        yield from _slices(seen, n)

    def add(batches):
        seen, n = np.zeros((slices, COUNTERS // slices), np.int64), np.zeros(slices, np.int64)
        for batch in batches:
            for i, more, part in zip(*(column.to_pylist() for column in batch.columns)):
                seen[i] += np.frombuffer(part, np.int64)
                n[i] += more
        yield from _slices(seen, n)

    def _slices(seen, n):
        rows = [(i, int(m), part.tobytes()) for i, (m, part) in enumerate(zip(np.broadcast_to(n, slices), seen.reshape(slices, -1))) if m]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary()))], ["slice", "n", "seen"])

    schema = "slice int, n long, seen binary"
    parts = map_batches(map_batches(docs, count, schema).repartition("slice"), add, schema).collect()  # one row per slice
    seen, n = np.zeros((slices, COUNTERS // slices)), 1
    for row in parts:
        seen[row["slice"]], n = np.frombuffer(row["seen"], np.int64), row["n"]
    share = np.clip(seen.ravel() / n, 1 / COUNTERS, 1.0)
    return (1 - RARITY * np.log(share) / np.log(COUNTERS)).astype(np.float32)


def text_key(text: str) -> bytes:
    """Equal for texts with the same words."""
    return hashlib.blake2b(b" ".join(text.encode().split()), digest_size=16).digest()


def _sketch(rarity: np.ndarray):
    def start():
        def bands(text: str) -> list[int]:
            found = shingles(text)
            return banded(samples(found[0], weights(*found, rarity)), BANDS)

        return lambda ids, prints, texts: [ids, prints, [text_key(text) for text in texts], [bands(text) for text in texts]]

    return start


def _texts_of_nodes():
    def work(nodes, meets, texts):
        right = [row for row in zip(nodes, meets, texts) if text_key(row[2]) == row[0]]  # an id may stand for several texts
        return zip(*right) if right else [[], [], []]

    return work


def _compare(rarity: np.ndarray):
    """Rows come sorted by pivot, each pivot's own text before the others'."""

    def start():
        state = {}

        def work(pivots, parts, others, crowded, nodes, meets, texts):
            out = []
            for pivot, other, crowd, node, met, text in zip(pivots, others, crowded, nodes, meets, texts):
                found = shingles(text)
                weighted = found[0], weights(*found, rarity)
                if not other:
                    state["pivot"] = weighted
                    continue
                linked = similarity(state["pivot"], weighted) >= SIMILAR
                out.append((node, pivot, met, linked, difference_bands(state["pivot"][0], weighted[0], rarity) if crowd else []))
            return zip(*out) if out else [[], [], [], [], []]

        return work

    return start


def compared_with_pivot(pairs: DataFrame, texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Whether the texts of ``pairs`` (``node``, ``pivot``) are similar, and the bands of what they differ in.

    A pivot's documents are dealt to tasks in groups, each with a copy of the
    pivot's text. How many there are follows from ``n``, the size of the band in
    which a pair met, so no task has to gather all documents of one pivot first.
    Neither a group nor the copies of a text grow faster than the square root of ``n``.
    """
    groups = F.ceil(F.col("n") / F.greatest(F.lit(GROUP), F.sqrt("n")))
    dealt = pairs.select("pivot", F.pmod(F.hash("node"), groups).alias("part"), F.lit(True).alias("other"), "crowded", "node")
    own = dealt.select("pivot", "part").distinct().select("*", F.lit(False).alias("other"), F.lit(False).alias("crowded"), F.col("pivot").alias("node"))
    rows = dealt.unionByName(own).join(texts, "node").select("pivot", "part", "other", "crowded", "node", "meets", "text")
    ordered = rows.repartition("pivot", "part").sortWithinPartitions("pivot", "part", "other")
    return map_columns(ordered, _compare(rarity), "node binary, pivot binary, meets long, linked boolean, bands array<long>")


def find_links(nodes: DataFrame, docs: DataFrame, rarity: np.ndarray) -> DataFrame:
    """Links (``node``, ``pivot``) that connect all groups of similar texts."""
    banded_nodes = nodes.select("node", F.explode("bands").alias("band"))
    crowded = banded_nodes.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    meeting = banded_nodes.join(crowded, "band").groupBy("node").agg(F.sum("n").alias("meets"))
    wanted = written(nodes.join(meeting, "node").select("node", "first_id", "meets", "bands"), "meeting")
    ids = written(wanted.select("node", "first_id", "meets"), "ids")
    picked = docs.join(broadcast_if_small(ids), docs["doc_id"].eqNullSafe(ids["first_id"])).select("node", "meets", "text")
    texts = written(map_columns(picked, _texts_of_nodes, "node binary, meets long, text string").dropDuplicates(["node"]), "texts")
    open_ = wanted.select(F.explode("bands").alias("band"), "node", "meets", F.lit(False).alias("linked"))
    links = nodes.select("node", F.col("node").alias("pivot")).limit(0)
    done = links.withColumn("crowded", F.lit(False))
    while True:
        # Who meets most others comes first. Documents that are linked to one pivot need no link between them.
        place = F.struct((-F.col("meets")).alias("less"), "node")
        placed = open_.select("band", place.alias("place"), "linked")
        groups = placed.groupBy("band").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.bool_and("linked").alias("all_linked")).where("n > 1 and not all_linked")
        grouped = placed.join(groups, "band")
        pivots = grouped.where((F.col("n") <= FEW) | (F.col("place") == F.col("first"))).select("band", F.col("place").alias("pivot"), F.col("linked").alias("pivot_linked"))
        met = grouped.join(pivots, "band").where("pivot < place and not (linked and pivot_linked)")
        pairs = met.groupBy(F.col("place.node").alias("node"), F.col("pivot.node").alias("pivot")).agg(F.max(F.col("n") > FEW).alias("crowded"), F.max("n").alias("n"))
        known = done.select(F.col("node").alias("a"), F.col("pivot").alias("b"), F.col("crowded").alias("known"))
        pairs = written(pairs.join(known, (F.col("node") == F.col("a")) & (F.col("pivot") == F.col("b")) & (F.col("known") | ~F.col("crowded")), "left_anti"), "pairs")
        if pairs.isEmpty():
            return links
        done = done.unionByName(pairs.drop("n"))
        compared = written(compared_with_pivot(pairs, texts, rarity), "compared")
        links = links.unionByName(compared.where("linked").select("node", "pivot"))
        open_ = compared.select(F.posexplode("bands").alias("i", "band"), "pivot", "node", "meets", "linked").withColumn("band", F.xxhash64("pivot", "i", "band")).drop("pivot", "i")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that are alike, directly or through others.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id of
    its group), ``class_size``, ``kept`` (the row that stands for its group),
    ``text_print`` (a hash of the text) and ``repeated`` (the row equals the one kept).
    Documents with the same words are always in one group, those without any
    words among them; a missing text has no words. Texts of fewer than five
    words are compared as a whole. A missing id counts as larger than all
    others; of repeated rows, one is kept. An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    rarity = rarities(texts.select("text"))
    printed = texts.select("doc_id", F.xxhash64("text").alias("text_print"), "text")
    rows = written(map_columns(printed, _sketch(rarity), "doc_id long, text_print long, node binary, bands array<long>"), "sketches")
    nodes = written(rows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"), F.min("bands").alias("bands")), "nodes")
    roots = components(find_links(nodes, texts, rarity))
    rooted = nodes.select("node", "first_id", "n").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = written(rooted, "rooted")
    classes = rooted.groupBy("root").agg(F.min("first_id").alias("class_id"), F.sum("n").alias("class_size"))
    member = rooted.join(classes, "root").select("node", "root", "class_id", "class_size")
    same_id = Window.partitionBy("root", "doc_id").orderBy("text_print")
    found = rows.select("doc_id", "text_print", "node").join(member, "node")
    found = found.withColumn("nth", F.row_number().over(same_id)).withColumn("first_print", F.first("text_print").over(same_id))
    stands = F.col("doc_id").eqNullSafe(F.col("class_id"))
    return found.select(
        *["doc_id", "class_id", "class_size", "text_print"],
        (stands & (F.col("nth") == 1)).alias("kept"),
        (stands & (F.col("nth") > 1) & (F.col("text_print") == F.col("first_print"))).alias("repeated"),
    )


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of :func:`near_copies`, all columns unchanged."""
    marks = near_copies(docs, id_column, text_column).where("not kept")
    marks = marks.select(F.col("doc_id").alias("drop_id"), F.col("text_print").alias("drop_key"), "repeated")
    return without_rows(docs, written(marks, "near-copies"), id_column, F.xxhash64(whole_text(text_column)))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all ``documents``."""
    return near_copies(read_table(spark, data_dir, "documents"))
