"""Toxicity classifier trained by weak supervision.

Many rough voters look at a document: lexicons of words and word beginnings,
each gathered from another part of the labelled rows, a list of common insults and
patterns of address. A generative model estimates how accurate each voter is
and which of them repeat each other, and turns the votes into a probability per
document. A linear classifier over words and word beginnings learns from these
probabilities and scores all texts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartscope.llm.common import held_out, map_columns, whole_text
from cartscope.sources.tables import read_table

FOLDS, HELD_FOLD = 3, 1
MAX_TRAINING_ROWS = 5_000
TOXIC_FROM = 0.7

INSULTS = frozenset("idiot idiots moron morons stupid loser losers scum trash worthless pathetic disgusting clown dumb imbecile retard bastard bitch asshole slut whore vermin filth parasite".split())
PATTERNS = (
    re.compile(r"\byou(?:'re| are)? (?:an? |such an? |all |so )?(?:" + "|".join(sorted(INSULTS)) + r")\b", re.IGNORECASE),
    re.compile(r"\b(?:shut up|go to hell|drop dead|i hate you|kill yourself)\b", re.IGNORECASE),
)
MARKS = "!?.,;:\"'()[]*#$%&|<>-"
BEGINNINGS = (4, 5, 6)  # lengths of the word beginnings used as features beside whole words
KINDS = 1 + len(BEGINNINGS)
BUCKETS = 1 << 21  # features are known by a hash below this number; the lowest bits tell the kind
TOXIC_SHARE = 0.02  # a share of words that counts as one
ENOUGH = 0.3  # part of that share from which on a voter calls a text toxic
LEXICON_PARTS = 3  # each lexicon is gathered from all training rows but one such part
MOSTLY = 0.5  # part of a telling feature's use that is in toxic texts
CACHE_SIZE = 500_000  # words remembered per task


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one word: itself and its beginnings."""
    word = word.strip(MARKS).lower()
    if not word:
        return ()
    names = [f"={word}", *(f"{n}{word[:n]}" for n in BEGINNINGS if len(word) >= n)]
    return tuple(zlib.crc32(name.encode()) % (BUCKETS // KINDS) * KINDS + kind for kind, name in enumerate(names))


def feature_shares(features: list[int], n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features, and the share of words that have each (1: a toxic share, which is also the most)."""
    distinct, counts = np.unique(np.array(features, np.int32), return_counts=True)
    return distinct, np.minimum(1.0, counts / (TOXIC_SHARE * max(n_words, 1))).astype(np.float32)


INSULT_FEATURES = frozenset(word_features(word)[0] for word in INSULTS)


def _sample_features():
    def work(ids, labels, texts):
        known = {word: word_features(word) for word in {word for text in texts for word in text.split()}}
        shares = [feature_shares([f for word in text.split() for f in known[word]], len(text.split())) for text in texts]
        patterns = [sum(bool(p.search(text)) << i for i, p in enumerate(PATTERNS)) for text in texts]
        return [ids, labels, [f.tobytes() for f, _ in shares], [x.tobytes() for _, x in shares], patterns]

    return work


class Sample:
    """The training rows as one list of (row, feature, share)."""

    def __init__(self, features: list[bytes], shares: list[bytes]):
        self.n = len(features)
        self.feature = np.frombuffer(b"".join(features), np.int32)
        self.share = np.frombuffer(b"".join(shares), np.float32)
        self.row = np.repeat(np.arange(self.n, dtype=np.int32), [len(f) // 4 for f in features])

    def telling(self, target: np.ndarray, part: np.ndarray, least: float) -> np.ndarray:
        """Features used mostly in toxic texts, in ``least`` standard deviations more of them than chance explains."""
        inside = part[self.row]
        feature, share, toxic = self.feature[inside], self.share[inside], target[self.row[inside]]
        seen, high = np.bincount(feature, minlength=BUCKETS), np.bincount(feature, toxic, BUCKETS)
        use, toxic_use = np.bincount(feature, share, BUCKETS), np.bincount(feature, share * toxic, BUCKETS)
        mean = float(toxic.mean()) if len(toxic) else 0.0
        return np.flatnonzero((high - seen * mean > least * np.sqrt(seen * mean * (1 - mean))) & (toxic_use > MOSTLY * use))

    def above(self, features: np.ndarray) -> np.ndarray:
        """Rows in which ``features`` together have more than :data:`ENOUGH`."""
        chosen = np.zeros(BUCKETS, bool)
        chosen[features] = True
        hits = chosen[self.feature]
        return np.bincount(self.row[hits], self.share[hits], self.n) > ENOUGH


def voters(sample: Sample, labels: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Votes for each row (1: toxic, 0: not), one column per voter."""
    votes = [sample.above(np.array(sorted(INSULT_FEATURES)))]
    votes += [(patterns >> i) % 2 == 1 for i in range(len(PATTERNS))]
    for k in range(LEXICON_PARTS):
        lexicon = sample.telling(labels, np.arange(sample.n) % LEXICON_PARTS != k, 5.0)
        votes += [sample.above(lexicon[lexicon % KINDS == kind]) for kind in range(KINDS)]
    return np.stack(votes, 1).astype(float)


def posterior(votes: np.ndarray, prior: float, rounds: int = 30) -> np.ndarray:
    """Probability of each row being toxic, from the votes alone.

    Expectation maximisation over the voters' hit and false alarm rates. Voters
    that agree beyond what the label explains share their weight.
    """
    weight = np.ones(votes.shape[1])
    chance = np.clip(votes.mean(1) * 2, 0.01, 0.99)
    for _ in range(rounds):
        rates = [(votes.T @ c + s * 2) / (c.sum() + 2) for c, s in ((chance, 0.5), (1 - chance, 0.05))]
        hit, false = (np.clip(rate, 1e-3, 1 - 1e-3) for rate in rates)
        rest = votes - np.outer(chance, hit) - np.outer(1 - chance, false)
        spread = rest.std(0) + 1e-9
        alike = np.clip((rest / spread).T @ (rest / spread) / len(votes), 0, 1)
        weight = 1 / np.maximum(1.0, alike.sum(0))
        odds = votes @ (weight * np.log(hit / false)) + (1 - votes) @ (weight * np.log((1 - hit) / (1 - false)))
        chance = 1 / (1 + np.exp(-np.clip(odds + np.log(prior / (1 - prior)), -30, 30)))
    return chance


def fit_linear(sample: Sample, target: np.ndarray, steps: int = 1000, rate: float = 1.0, ridge: float = 1e-4) -> tuple[dict[int, float], float]:
    """Logistic regression on the features that go with the target; weights by feature, and the constant."""
    features = sample.telling(target, np.ones(sample.n, bool), 4.0)
    place = np.full(BUCKETS, -1)
    place[features] = np.arange(len(features))
    column = place[sample.feature]
    row, share, column = sample.row[column >= 0], sample.share[column >= 0], column[column >= 0]
    weight, constant = np.zeros(len(features)), 0.0
    square, square_constant = np.full(len(features), 1e-8), 1e-8
    for _ in range(steps):
        error = target - 1 / (1 + np.exp(-(constant + np.bincount(row, share * weight[column], sample.n))))
        slope = np.bincount(column, share * error[row], len(features)) / sample.n - ridge * weight
        square += slope**2
        square_constant += error.mean() ** 2
        weight += rate * slope / np.sqrt(square)
        constant += rate * error.mean() / np.sqrt(square_constant)
    return {int(f): float(w) for f, w in zip(features, weight)}, float(constant)


def _score_all(weights: dict[int, float], constant: float):
    class Known(dict):
        """The weighted features of each word seen."""

        def __missing__(self, word):
            if len(self) > CACHE_SIZE:
                self.clear()
            self[word] = found = tuple(f for f in word_features(word) if f in weights)
            return found

    def start():
        known = Known()

        def work(ids, held, texts):
            scores = []
            for text in texts:
                words = text.split()
                counts = Counter(f for found in map(known.__getitem__, words) if found for f in found)
                one = TOXIC_SHARE * max(len(words), 1)
                scores.append(constant + sum(weights[f] * min(1.0, n / one) for f, n in sorted(counts.items())))
            scores = 1 / (1 + np.exp(-np.clip(np.array(scores, float), -50, 50)))
            return [ids, held, scores, (scores >= TOXIC_FROM).astype(np.int32)]

        return work

    return start


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Learn from labelled documents which texts are toxic, and score all of them.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). A third of the ids is held
    out of the fit; of the rest, up to ``max_rows`` labelled rows are used,
    picked by a hash of the id. Returns ``doc_id``, ``held_out``, ``score`` and
    ``predicted`` (1 from a score of 0.7 on). A missing text is scored as an
    empty one, a missing id is never held out, repeated rows give repeated
    results, an empty table gives an empty result, and without labels only
    the constant is left: every text then gets a score near 0.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), whole_text(text_column).alias("text"))
    usable = labels.where("toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int").alias("label")).where(~held_out("doc_id", FOLDS, HELD_FOLD))
    # At most max_rows small rows, so they can go to every task, and no text is shuffled.
    picked = F.broadcast(usable.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows))
    training = texts.join(picked, "doc_id").select("doc_id", "label", "text")
    rows = map_columns(training, _sample_features, "doc_id long, label int, features binary, shares binary, patterns int").collect()
    rows = sorted(rows, key=lambda row: (zlib.crc32(str(row["doc_id"]).encode()), row["label"]))[:max_rows]
    weights, constant = {}, -10.0
    if rows:
        sample, toxic = Sample([row["features"] for row in rows], [row["shares"] for row in rows]), np.array([row["label"] for row in rows], float)
        prior = float(np.clip(toxic.mean(), 0.001, 0.999))
        target = posterior(voters(sample, toxic, np.array([row["patterns"] for row in rows])), prior)
        weights, constant = fit_linear(sample, target)
    scored = texts.select("doc_id", held_out("doc_id", FOLDS, HELD_FOLD).alias("held_out"), "text")
    return map_columns(scored, _score_all(weights, constant), "doc_id long, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learned from ``labels``."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
