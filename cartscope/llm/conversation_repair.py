"""Repair of conversations whose turns are missing, repeated or out of order.

A sound conversation has an optional system turn and then questions of the user,
each with an answer of the assistant. The cheapest edits that make one sound are
found from its end: a cost vector holds, for each state of the conversation so
far, what the rest costs. Costs within a vector differ by little, so there are few
vectors once their least entry is taken off. A table has the step from each of
them over every block of turns, worked out once; a conversation is then read block
by block by lookup. To name the edits, the blocks are opened again from the vector
behind them, and of equally cheap edits the first by letter is taken.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from cartscope.llm.common import map_batches

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3  # what an edit costs, and what a kept turn without an end adds
BLOCK = 4  # turns looked up at once
# States by the last turn kept: none yet, system, user, assistant. Whether a conversation may end there, and what may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # a new or changed turn
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FAULTY = 8  # the symbol of a turn that has to go; others are twice the role's state (0: unknown role), plus 1 if cut off
SYMBOLS = 9
END = (0, 2 * INSERT, INSERT, 0)  # costs when no turn is left

TURN_SCHEMA = "conv_id long, place long, turn long, role string, text string, edit string"
REPORT_SCHEMA = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _moves(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits (letter, cost, next state) of a turn, by letter."""
    found = [("D", DELETE, state)]
    if symbol != FAULTY:
        role, ends = symbol // 2, CUT_OFF * (symbol % 2)
        if role == NEXT[state] or role == SYSTEM and state == START:
            found.append(("K", KEEP + ends, role))
        found.append(("R", REROLE + ends, NEXT[state]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost vector in front of a turn, from the one behind it."""
    costs = [min(cost + after[to] for _, cost, to in _moves(symbol, state)) for state in range(4)]
    return tuple(min(costs[state], INSERT + costs[NEXT[state]], 2 * INSERT + costs[NEXT[NEXT[state]]]) for state in range(4))


class Tables:
    """Steps between normalised cost vectors over one turn and over every block of turns."""

    def __init__(self):
        self.vectors, self.steps, self.rises = [END], [], []
        number = {END: 0}
        for vector in self.vectors:  # grows as new ones are met
            steps, rises = [], []
            for symbol in range(SYMBOLS):
                costs = _before(symbol, vector)
                least = min(costs)
                costs = tuple(cost - least for cost in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                steps.append(number[costs])
                rises.append(least)
            self.steps.append(steps)
            self.rises.append(rises)
        step, rise = np.array(self.steps), np.array(self.rises)
        # A block's number has its last turn as the lowest digit; blocks of one turn more are made from shorter ones.
        self.block_steps, self.block_rises = step, rise
        for _ in range(BLOCK - 1):
            self.block_rises = (rise[:, None, :] + self.block_rises[step].transpose(0, 2, 1)).reshape(len(step), -1)
            self.block_steps = self.block_steps[step].transpose(0, 2, 1).reshape(len(step), -1)


@lru_cache(maxsize=1)
def tables() -> Tables:
    return Tables()


@lru_cache(maxsize=None)  # few vectors, symbols and states
def _edits(vector: int, symbol: int, state: int) -> tuple[str, int]:
    """Cheapest edits up to and including a turn, first by letter, and the state behind it."""
    rest = tables().vectors[vector]
    costs, letters = _before(symbol, rest), ""
    while True:
        cheapest = {letter: to for letter, cost, to in _moves(symbol, state) if costs[state] == cost + rest[to]}
        if costs[state] == INSERT + costs[NEXT[state]]:
            cheapest["I"] = NEXT[state]
        letter = min(cheapest)
        letters, state = letters + letter, cheapest[letter]
        if letter != "I":
            return letters, state


def cheapest_edits(symbols: bytes) -> tuple[int, str]:
    """Least cost of making a conversation sound, and the edits: Delete, Insert, Keep and Rerole, by their initials."""
    t = tables()
    odd = len(symbols) % BLOCK  # these first turns are stepped over one by one
    digits = np.frombuffer(symbols, np.uint8, offset=odd).reshape(-1, BLOCK).astype(np.int64)
    behind, cost, vector = [], 0, 0
    for block in reversed((digits @ SYMBOLS ** np.arange(BLOCK)[::-1]).tolist()):
        behind.append(vector)
        cost += int(t.block_rises[vector, block])
        vector = int(t.block_steps[vector, block])
    behind.append(vector)
    for symbol in reversed(symbols[:odd]):
        cost += t.rises[vector][symbol]
        vector = t.steps[vector][symbol]
    cost += t.vectors[vector][START]
    edits, state, at = [], START, 0
    for end in range(odd, len(symbols) + 1, BLOCK):
        after, block = [behind.pop()], symbols[at:end]
        for symbol in reversed(block[1:]):
            after.append(t.steps[after[-1]][symbol])
        for symbol in block:
            letters, state = _edits(after.pop(), symbol, state)
            edits.append(letters)
        at = end
    while END[state]:
        edits.append("I")
        state = NEXT[state]
    return cost, "".join(edits)


@dataclass
class Conversation:
    """What is known of one conversation while its turns pass by: first all without their texts, then all with them."""

    conv_id: int | None
    symbols: bytearray = field(default_factory=bytearray)
    faults: Counter = field(default_factory=Counter)
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0
    last_initial: str | None = None
    edits: Iterator[str] | None = None
    report: tuple = ()
    state: int = START
    place: int = 0
    digest: hashlib._Hash = field(default_factory=hashlib.sha256)

    def read(self, turn: int | None, role: str, copies: int, blank: bool, repeated: bool, ended: bool) -> None:
        """Take note of ``copies`` equal turns."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        initial = role[:1]
        self.faults["illegal"] += (self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au")) + copies - 1
        self.last_initial = initial
        self.faults["blank"] += copies * blank
        self.faults["duplicate"] += (copies - 1 + repeated) * (not blank)
        cut_off = not (blank or repeated or ended)
        self.faults["truncated"] += cut_off
        self.symbols.append(FAULTY if blank or repeated else 2 * INITIALS.get(initial, 0) + cut_off)
        self.symbols.extend(bytes([FAULTY]) * (copies - 1))

    def plan(self) -> None:
        cost, edits = cheapest_edits(bytes(self.symbols))
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        self.report = (self.conv_id, gaps, *(self.faults[name] for name in ("blank", "duplicate", "truncated", "illegal")), cost, edits)
        self.edits, self.symbols = iter(edits), bytearray()

    def _put(self, turn: int | None, role: str, text: str, edit: str) -> tuple:
        self.digest.update(f"{chr(10) if self.place else ''}{role}:{text}".encode())
        self.place += 1
        return self.conv_id, self.place, turn, role, text, edit

    def write(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        """The repaired turns up to this one."""
        for edit in self.edits:
            if edit == "I":
                self.state = NEXT[self.state]
                yield self._put(None, ROLES[self.state], "", edit)
                continue
            if edit != "D":
                self.state = INITIALS[role[0]] if edit == "K" else NEXT[self.state]
                yield self._put(turn, role if edit == "K" else ROLES[self.state], text, edit)
            return

    def close(self) -> Iterator[tuple]:
        """Turns added behind the last one."""
        for edit in self.edits:
            self.state = NEXT[self.state]
            yield self._put(None, ROLES[self.state], "", edit)


def repair(reports: bool):
    """Reports of the conversations, or else their repaired turns; rows come sorted as :func:`_ordered_turns` has them."""
    out = to_arrow_schema(T.StructType.fromDDL(REPORT_SCHEMA if reports else TURN_SCHEMA))

    def ended(talk: Conversation) -> Iterator[tuple]:
        more = list(talk.close())
        return iter([(*talk.report, talk.digest.hexdigest())]) if reports else iter(more)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        talk = None
        for batch in batches:
            for conv_id, with_text, turn, role, text, copies, blank, repeated, ends in zip(*(column.to_pylist() for column in batch.columns)):
                if talk is None or conv_id != talk.conv_id:
                    if talk is not None:
                        yield from ended(talk)
                    talk = Conversation(conv_id)
                if not with_text:
                    talk.read(turn, role, copies, blank, repeated, ends)
                    continue
                if talk.edits is None:
                    talk.plan()
                for row in talk.write(turn, role, text):
                    if not reports:
                        yield row
        if talk is not None:
            yield from ended(talk)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(results(batches), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), out)], schema=out)

    return run


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Each conversation in one task and in order, twice: first what is to know of its turns, then their texts.

    So a task never holds the texts of a conversation, however long it is.
    Within one turn number, rows are ordered by role and text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    turns = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    turns = turns.select("*", F.substring("text", 1, 32).alias("lead"), F.unhex(F.sha2("text", 256)).alias("print"))
    written_part = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    order = ["turn", "role", "lead", "print"]
    known = turns.groupBy("conv_id", *order).agg(
        F.count("*").cast("int").alias("copies"),
        F.first(written_part == "").alias("blank"),
        F.first(F.right(written_part, F.lit(1)).isin(".", "!", "?")).alias("ends"),
    )
    earlier = Window.partitionBy("conv_id", "role", "print").orderBy("turn")
    known = known.withColumn("repeated", F.row_number().over(earlier) > 1).withColumn("with_text", F.lit(False))
    both = known.unionByName(turns.withColumn("with_text", F.lit(True)), allowMissingColumns=True)
    placed = both.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", *order)
    return placed.select("conv_id", "with_text", "turn", "role", "text", "copies", "blank", "repeated", "ends")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, turn by turn.

    Returns ``conv_id``, ``place`` (from 1), ``turn`` (missing if the turn was
    added), ``role``, ``text`` and ``edit``: K for a turn kept, R for one with
    another role, I for an added one. Turns that are blank or repeat an earlier
    one are gone. A missing text is blank, a missing role is unknown, and missing
    turn numbers come first. Rows without ``conv_id`` count as one conversation.
    An empty table gives an empty result; other columns are ignored.
    """
    return map_batches(_ordered_turns(conversations), repair(False), TURN_SCHEMA)


def repair_report(conversations: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults and the edits that :func:`repaired_turns` makes.

    Counts missing turn numbers (``gaps``), each turn's first fault (``blank``,
    ``duplicate`` or ``truncated``) and neighbours whose roles may not follow each
    other (``illegal``). ``audit`` has the initials of the edits, ``cost`` their
    cost, ``repaired_sha256`` a digest of the repaired ``role:text`` lines.
    Conversations of ``expected`` (``conv_id``) without any turn are reported as empty ones.
    """
    found = map_batches(_ordered_turns(conversations), repair(True), REPORT_SCHEMA)
    if expected is None:
        return found
    ids = expected.select(F.col("conv_id").cast("long")).distinct()
    joined = ids.join(found, ids["conv_id"].eqNullSafe(found["conv_id"]), "left").drop(found["conv_id"])
    empty = {**dict.fromkeys(["gaps", "blank", "duplicate", "truncated", "illegal", "cost"], 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.fillna(empty)
