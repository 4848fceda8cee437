"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

from cartscope.llm import conversation_repair as repair

SPACE = " \t\n\x0b\x0c\r"


def all_edits(turns):
    """Cheapest (cost, edits, repaired lines) for turns of (role, text, has to go, is cut off), by trying everything."""
    heap, best = [(0, "", 0, "", ())], None
    while heap:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles) and (not best or (cost, edits) < best[:2]):
            best = cost, edits, lines
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, edits + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(turns):
            role, text, goes, cut = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, roles, lines))
            if not goes:
                heapq.heappush(heap, (cost + 3 * cut, edits + "K", at + 1, roles + (role[:1] or "?"), (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 3 + 3 * cut, edits + "R", at + 1, roles + new[0], (*lines, f"{new}:{text}")))
    return best


def plain_report(conv_id, rows):
    rows = sorted(((turn, role or "", text or "") for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, turns, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), [], set()
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        turns.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
    numbers = {r[0] for r in rows if r[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, edits, lines = all_edits(turns)
    return conv_id, gaps, *faults.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_tables_against_all_edits():
    rng = random.Random(1)
    role = {0: "tool", 1: "system", 2: "user", 3: "assistant", 4: "user"}
    for _ in range(300):
        symbols = bytes(rng.choice([2, 4, 6, 4, 6, 5, 7, 0, 8, 3]) for _ in range(rng.randint(0, 6)))
        assert repair.cheapest_edits(symbols) == all_edits([(role[s // 2], "", s == 8, s % 2) for s in symbols])[:2]


def test_reports_and_turns(spark):
    rng = random.Random(2)
    texts = ["Hi.", "Why? ", "Because\n", "", None, " \t", "So it is!", "\x85", "A text that goes on for longer than others do. 1", "A text that goes on for longer than others do. 2."]
    rows = defaultdict(list)
    for conv in [*range(120), None]:
        for _ in range(rng.randint(1, 6)):
            rows[conv].append((rng.choice([None, *range(7)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts)))
    talks = spark.createDataFrame([(conv, *row, 1) for conv in rows for row in rows[conv]], "conv_id long, turn long, role string, text string, cost int")
    want = {conv: plain_report(conv, rows[conv]) for conv in rows}
    assert {r.conv_id: tuple(r) for r in repair.repair_report(talks).collect()} == want
    lines = defaultdict(list)
    for r in sorted(repair.repaired_turns(talks).collect(), key=lambda r: r.place):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
        assert r.edit in "KRI" and (r.edit != "I" or r.turn is None)
    assert all(hashlib.sha256("\n".join(lines[conv]).encode()).hexdigest() == want[conv][-1] for conv in rows)
    more = spark.createDataFrame([(1000,), (1,)], "conv_id long")
    found = {r.conv_id: tuple(r) for r in repair.repair_report(talks, expected=more).collect()}
    assert found == {1: want[1], 1000: (1000, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert repair.repair_report(talks.limit(0)).count() == 0 and repair.repaired_turns(talks.limit(0)).count() == 0
