"""Repairs against a search of the cheapest edits, on conversations made up for the test."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from marquee.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def speakers(state):
    return ["assistant"] if state == "u" else ["user"]


def plain_repair(rows):
    """Faults and the cheapest, then alphabetically first edits, by a search over all of them."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for _, t, r, x, _ in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        inner = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not inner else "duplicate" if (role, text) in seen else "cut" if inner[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, state, new = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(rows) and state in ("", "a"):
            break
        for role in speakers(state):
            heapq.heappush(heap, (cost + 2, audit + "I", at, role[0], new + (f"{role}:",)))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state, new))
            if faults[at] in ("", "cut"):
                cut = faults[at] == "cut"
                if role[:1] in [s[0] for s in speakers(state)] or (role[:1] == "s" and state == ""):
                    heapq.heappush(heap, (cost + cut, audit + "K", at + 1, role[0], new + (f"{role}:{text}",)))
                for fit in speakers(state):
                    heapq.heappush(heap, (cost + cut + 2, audit + "R", at + 1, fit[0], new + (f"{fit}:{text}",)))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "cut")), illegal, cost, audit,
            hashlib.sha256("\n".join(new).encode()).hexdigest())


def made_up_turns(lengths, seed=0):
    rng, rows = random.Random(seed), []
    for conv, length in enumerate(lengths):
        for i in range(length):
            turn = None if rng.random() < 0.03 else i + rng.randrange(3)
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "", "tool"])
            text = rng.choice(["Yes.", "no", "", " \t", None, f"What {i}?", f"Well {i}", "Ends in é", "More! \n"])
            rows.append((conv, turn, role, text, "x"))
    return rows


@pytest.mark.parametrize("chunk", [1, 3, 1024])
def test_report_matches_a_search_whatever_the_chunks(spark, chunk, monkeypatch):
    rows = made_up_turns([1, 2, 3, 4, 5] * 30 + [60, 300], seed=chunk)
    plan = cr.repaired_chunks
    monkeypatch.setattr(cr, "repaired_chunks", lambda turns: plan(turns, chunk))
    got = {r[0]: tuple(r)[1:] for r in cr.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    by_id = {}
    for row in rows:
        by_id.setdefault(row[0], []).append(row)
    assert got == {conv: plain_repair(turns) for conv, turns in by_id.items()}


def test_repaired_turns_have_the_shape_of_a_conversation(spark):
    turns = spark.createDataFrame(made_up_turns([7] * 40, seed=9), SCHEMA)
    repaired = {}
    for row in cr.repaired_turns(turns).orderBy("conv_id", "place").collect():
        repaired.setdefault(row.conv_id, []).append(row.role[0])
    assert repaired
    for roles in repaired.values():
        body = roles[roles[0] == "s":]
        assert body and "".join(body) == "ua" * (len(body) // 2)


def test_empty_table_and_silent_conversations(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (2, 0, "user", "Ho.", "")], SCHEMA)
    assert cr.repair_report(turns.where(F.lit(False))).count() == 0
    report = cr.with_silent(cr.repair_report(turns.where("conv_id = 1")), turns)
    silent = report.where("conv_id = 2").first()
    assert tuple(silent) == (2, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
