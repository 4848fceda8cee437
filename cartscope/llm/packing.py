"""Packing documents into token sequences of a fixed length.

Only the lengths matter for a packing, and there are no more lengths than
tokens in a sequence. Spark tokenises the documents, numbers the pieces of
each length and counts them; the plan is made on those counts, whatever their
size, and Spark then looks up the place of every piece.

The plan starts with a reduction: a small set of pieces that provably
dominates every other choice for its longest piece (it fills the sequence, or
no two other pieces would fit beside it) is fixed for good. What remains is
packed by best fit, longest first.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartscope.llm.common import map_columns, whole_text, written
from cartscope.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_ID = 0  # closes every document
TOKENIZER_FILE = "word_bpe_49k.json"
WORD_END = "</w>"  # marks the last token of a word in the vocabulary
NOT_BLANK = re.compile(r"(?:\S|[\x1c-\x1f])+")
CACHE_SIZE = 1_000_000  # words remembered per task

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"
PLACED_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@cache
def tokenizer(path: str) -> tuple[Tokenizer, np.ndarray]:
    """The tokenizer, and which of its ids end a word."""
    loaded = Tokenizer.from_file(path)
    loaded.encode_special_tokens = True  # their names in a text are ordinary text
    ends = np.zeros(loaded.get_vocab_size(), bool)
    ends[[i for token, i in loaded.get_vocab().items() if token.endswith(WORD_END)]] = True
    return loaded, ends


class WordIds(dict):
    """Token ids (little-endian, 4 bytes each) by word.

    The tokenizer drops white space and never joins across it, so the ids of a
    text are those of its words, and each word needs to be encoded only once.
    """

    def __init__(self, path: str):
        self.tokenizer, self.ends = tokenizer(path)

    def encode(self, text: str) -> bytes:
        # str.split() takes these four controls for white space, the tokenizer doesn't
        words = NOT_BLANK.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        if missing := {word for word in words if word not in self}:
            if len(self) > CACHE_SIZE:
                self.clear()
                missing = set(words)
            self.learn(missing)
        return b"".join(map(self.__getitem__, words))

    def learn(self, words: set[str]) -> None:
        # Most new words are known ones with a capital or a stop; these two marks are always tokens of their own.
        bare = {word: word.rstrip(".,") for word in words}
        plain = {word: core.lower() if core.isascii() else core for word, core in bare.items() if core.lower().isalpha()}
        fresh = list({word for word in plain.values() if word not in self})
        ids = np.array(self.ids(" ".join(fresh)), "<u4")
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) == len(fresh):
            data, last = ids.tobytes(), 0
            for word, stop in zip(fresh, (4 * stops).tolist()):
                self[word] = data[last:stop]
                last = stop
        else:  # some letters are split when put in lower case
            self.update((word, self.packed(word)) for word in fresh)
        for word in words:
            if word not in self:
                core = plain.get(word)
                self[word] = self.packed(word) if core is None else self[core] + self.marks(word[len(bare[word]) :])

    def marks(self, tail: str) -> bytes:
        if tail and tail not in self:
            self[tail] = self.packed(tail)
        return self[tail] if tail else b""

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def packed(self, text: str) -> bytes:
        return np.array(self.ids(text), "<u4").tobytes()


def _tokenise(path: str, size: int):
    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        words, part, seen = WordIds(path), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([END_ID], "<u4").tobytes()

        def work(ids, texts):
            rows = []
            for doc_id, text in zip(ids, texts):
                data = words.encode(text) + end
                for piece, at in enumerate(range(0, len(data), 4 * size)):
                    cut = data[at : at + 4 * size]
                    length = len(cut) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(cut), part, seen[length]))
                    seen[length] += 1
            return zip(*rows) if rows else [[]] * 7

        return work

    return start


class Plan:
    """Where the n-th piece of each length goes, as ranges of pieces over ranges of sequences."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.left = size, dict(counts)
        self.ranges: list[tuple[int, ...]] = []
        self.used: dict[int, int] = defaultdict(int)  # pieces placed so far, by length
        self.sequences = 0
        self.reduce()
        self.best_fit()

    def put(self, length: int, count: int, first_sequence: int, each: int, offset: int) -> None:
        """Place the next ``count`` pieces of a length, ``each`` to a sequence, from ``offset`` on."""
        self.ranges.append((length, self.used[length], first_sequence, each, offset))
        self.used[length] += count
        self.left[length] -= count

    def reduce(self) -> None:
        """Fix dominating sets until none is left."""
        changed = True
        while changed:
            changed = False
            for length in sorted(self.left, reverse=True):
                while self.left[length] and (fixed := self.dominating(length)):
                    partner, count = fixed
                    self.put(length, count, self.sequences, 1, 0)
                    if partner:
                        self.put(partner, count, self.sequences, 1, length)
                    self.sequences += count
                    changed = True

    def dominating(self, length: int) -> tuple[int, int] | None:
        """The partner (0: none) that is at least as good as any other choice, and how often it can be used."""
        room = self.size - length
        there = lambda x: self.left.get(x, 0) - (x == length)
        partner = next((x for x in range(room, 0, -1) if there(x) > 0), 0)
        if not partner:
            return 0, self.left[length]
        if partner < room:
            smallest = next(x for x in range(1, room + 1) if there(x) > 0)
            second = smallest if there(smallest) > 1 else next((x for x in range(smallest + 1, room + 1) if there(x) > 0), room + 1)
            if smallest + second <= room:
                return None
        return partner, self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner])

    def best_fit(self) -> None:
        """Longest first, each piece into the fullest sequence that has room for it."""
        open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, how many)
        for length in sorted(self.left, reverse=True):
            while count := self.left[length]:
                room = next((r for r in range(length, self.size) if open_[r]), self.size)
                each = room // length
                if room == self.size:
                    first, number = self.sequences, max(1, count // each)
                    self.sequences += number
                else:
                    first, number = open_[room].pop()
                if count < each:
                    taken, each = 1, count
                else:
                    taken = min(number, count // each)
                self.put(length, taken * each, first, each, self.size - room)
                open_[room - each * length].append((first, taken))
                if number > taken:
                    open_[room].append((first + taken, number - taken))

    def table(self) -> np.ndarray:
        return np.array(sorted(self.ranges), np.int64).reshape(-1, 5)


def _place(table: np.ndarray):
    def start():
        keys = (table[:, 0] << 48) + table[:, 1]

        def work(ids, pieces, starts, lengths, checks, ranks):
            lengths, ranks = np.array(lengths, np.int64), np.array(ranks, np.int64)
            row = np.searchsorted(keys, (lengths << 48) + ranks, "right") - 1
            nth = ranks - table[row, 1]
            return [ids, pieces, starts, lengths, checks, table[row, 2] + nth // table[row, 3], table[row, 4] + nth % table[row, 3] * lengths]

        return work

    return start


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_LENGTH, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``size`` tokens.

    A document is its token ids and a closing id; only documents longer than a
    sequence are cut. Returns one row per piece: ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    A missing text counts as empty and takes one token. Repeated rows are
    packed one by one. An empty table gives an empty result.
    """
    picked = docs.select(F.col(id_column).cast("long"), whole_text(text_column))
    pieces = written(map_columns(picked, _tokenise(tokenizer_path, size), PIECE_SCHEMA), "pieces")
    # Pieces of a length are numbered within their task; what earlier tasks have is added here.
    by_part = written(pieces.groupBy("length", "part").count(), "piece-counts")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_part.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    # At most one row per length, of which there are ``size``.
    counts = {row["length"]: row["n"] for row in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    numbered = pieces.join(offsets, ["length", "part"])
    ranked = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("rank"))
    return map_columns(ranked, _place(Plan(counts, size).table()), PLACED_SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed for training.

    ``tokenizer_dir`` holds the tokenizer file, on every executor; it defaults
    to the environment variable ``TOKENIZER_DIR``.
    """
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
