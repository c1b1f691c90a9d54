"""Repair the turns of conversations with the fewest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Edits and their costs: keep a turn (K, 0, and
1 more if its text is truncated), give it the role that fits (R, 2, and the
same surcharge), delete it (D, 3) and insert an empty turn (I, 2).  Blank and
repeated turns have to go.  Of equally cheap repairs the one whose edits come
first in the alphabet is taken.

The cheapest edits are found from the end of a conversation by dynamic
programming over four states.  Conversations of any length are cut into chunks
that are solved side by side:

1. every chunk starts from a speculative vector of costs, as if the
   conversation ended there;
2. chunks whose successor turned out to start with other costs are run again
   from those, until their vectors differ from the earlier ones by a constant
   only, which changes no decision.  Passes go on until every chunk agrees with
   the next one;
3. each chunk maps the state it is entered in to the state it is left in;
   stitched together, these maps tell how each chunk is entered, and the edits
   are read off.

Missing roles and texts count as one space.  Turns without a number come first;
turns with the same number go by role, then text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.staging import WHITE_SPACE, salted_lookup, staged
from marquee.session import ship_package

CHUNK = 1024
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1

# States: nothing said yet, after a system, a user and an assistant turn.
NEXT_SPEAKER = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
# Costs of ending in each state: an unanswered user needs one more turn, a lone system turn two.
END = (0, 2 * INSERT, INSERT, 0)
# A turn's kind is its fault times four plus the state that its role leads to (0: any other role).
SOUND, BLANK, DUPLICATE, CUT = range(4)


def _options(kind: int, after: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """Edits of one turn in a state, as ``(cost to the end, edit, next state)``."""
    fault, role = divmod(kind, 4)
    options = [(DELETE + after[state], "D", state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        speaker = NEXT_SPEAKER[state]
        if role == speaker or (role == 1 and state == 0):
            options.append((extra + after[role], "K", role))
        if role != speaker:
            options.append((extra + REROLE + after[speaker], "R", speaker))
    return options


@cache
def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end before a turn, given those after it, less their minimum."""
    direct = [min(_options(kind, after, state))[0] for state in range(4)]
    once = [min(direct[s], INSERT + direct[NEXT_SPEAKER[s]]) for s in range(4)]
    costs = [min(direct[s], INSERT + once[NEXT_SPEAKER[s]]) for s in range(4)]
    return tuple(c - min(costs) for c in costs)


@cache
def _edits(kind: int, after: tuple[int, ...], state: int) -> tuple[str, int, int]:
    """The first cheapest edits up to and including a turn, the state they lead to and their cost."""
    direct = [min(_options(kind, after, s))[0] for s in range(4)]
    cheapest = lambda s: min(direct[s], INSERT + direct[NEXT_SPEAKER[s]], 2 * INSERT + direct[NEXT_SPEAKER[NEXT_SPEAKER[s]]])
    made, spent = "", 0
    while True:
        best = cheapest(state)
        choices = [(edit, cost, to) for cost, edit, to in _options(kind, after, state) if cost == best]
        if INSERT + cheapest(NEXT_SPEAKER[state]) == best:
            choices.append(("I", best, NEXT_SPEAKER[state]))
        edit, cost, to = min(choices)
        made += edit
        if edit != "I":
            return made, to, spent + cost - after[to]
        spent, state = spent + INSERT, to


def _vectors(kinds: bytes, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs to the end before each turn and after the last one."""
    vectors = [end]
    for kind in reversed(kinds):
        vectors.append(_before(kind, vectors[-1]))
    return vectors[::-1]


def _corrected_start(kinds: bytes, end: tuple[int, ...], old_end: tuple[int, ...], old_start: tuple[int, ...]) -> tuple[int, ...]:
    """The first vector for another end; the run stops where both ends lead to the same vector."""
    for kind in reversed(kinds):
        end, old_end = _before(kind, end), _before(kind, old_end)
        if end == old_end:
            return old_start
    return end


def _exit_state(kinds: bytes, vectors: list[tuple[int, ...]], state: int) -> int:
    for kind, after in zip(kinds, vectors[1:]):
        state = _edits(kind, after, state)[1]
    return state


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(c - min(costs) for c in costs)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Stored turns with the ``kind`` of each: ``conv_id, turn, role, text, kind, row_id, mark``."""
    role, text = F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    conversation = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    mark = F.md5(F.concat_ws("\0", conversation, "role", "text"))
    rows = staged(rows.select("*", mark.alias("mark"), F.monotonically_increasing_id().alias("row_id")), "conversation-turns")
    place = F.struct("turn", "row_id")
    repeated = staged(rows.groupBy("mark").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select(
        "mark", F.col("first.row_id").alias("first_id")), "conversation-repeats")
    inner = F.regexp_replace("text", f"{WHITE_SPACE}\\z", "")
    fault = (F.when(inner == "", BLANK).when(F.col("first_id") != F.col("row_id"), DUPLICATE)
             .when(~F.substring(inner, -1, 1).isin(".", "!", "?"), CUT).otherwise(SOUND))
    state = F.coalesce(F.expr("nullif(position(left(role, 1), 'sua'), 0)"), F.lit(0))
    state = F.when(F.col("role") == "", 0).otherwise(state)
    return salted_lookup(rows, repeated, "mark", "row_id").withColumn("kind", (fault * 4 + state).cast("byte")).drop("first_id")


def _in_order(turns: DataFrame) -> DataFrame:
    """Sort turns over all partitions; a long conversation spreads over several."""
    order = ["conv_id", "turn", "role", F.left("text", F.lit(40)), "mark", "row_id"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order)


def chunked(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Runs of turns of one conversation, with the costs at their start if the conversation ended with them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            if not len(batch):
                continue
            same = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            first = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
            within = np.arange(len(batch)) - np.repeat(first, np.diff(np.append(first, len(batch))))
            starts = np.flatnonzero(within % chunk == 0)
            bounds = pa.array(np.append(starts, len(batch)).astype(np.int32))
            raw, edges = batch["kind"].to_numpy().tobytes(), bounds.to_pylist()
            kinds = [raw[a:b] for a, b in zip(edges, edges[1:])]
            begin = [list(_vectors(k, _level(END))[0]) for k in kinds]
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"].take(pa.array(starts)), pa.array(number + starts), pa.array(kinds, pa.binary()), pa.array(begin, pa.list_(pa.int32())),
                 *(pa.ListArray.from_arrays(bounds, batch[c]) for c in ("turn", "role", "text"))],
                ["conv_id", "chunk", "kinds", "start", "turns", "roles", "texts"])
            number += len(batch)

    id_type = turns.schema["conv_id"].dataType.simpleString()
    return _in_order(turns).select("conv_id", "turn", "role", "text", "kind").mapInArrow(
        cut, f"conv_id {id_type}, chunk long, kinds binary, start array<int>, turns array<long>, roles array<string>, texts array<string>")


def _rerun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start vectors for the ends that the next chunks call for."""
    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("kinds", "next", "end", "start"))
        start = [list(_corrected_start(k, tuple(n), tuple(e), tuple(s))) for k, n, e, s in zip(*columns)]
        yield pa.RecordBatch.from_arrays([batch["chunk"], batch["next"], pa.array(start, pa.list_(pa.int32()))], ["chunk", "end", "start"])


def _entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow the states through the chunks of each conversation, which come in order."""
    state = 0
    for batch in batches:
        entries = []
        for opens, exits in zip(batch["opens"].to_pylist(), batch["exits"].to_pylist()):
            entries.append(0 if opens else state)
            state = exits[entries[-1]]
        yield pa.RecordBatch.from_arrays([batch["chunk"], pa.array(entries, pa.int32())], ["chunk", "entry"])


def _exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [_vectors(k, tuple(e)) for k, e in zip(batch["kinds"].to_pylist(), batch["end"].to_pylist())]
        exits = [[_exit_state(k, v, s) for s in range(4)] for k, v in zip(batch["kinds"].to_pylist(), vectors)]
        yield pa.RecordBatch.from_arrays([batch["chunk"], pa.array(exits, pa.list_(pa.int32()))], ["chunk", "exits"])


def stitched(chunks: DataFrame) -> DataFrame:
    """How to solve each chunk of conversations that have several: ``chunk, end, entry, last``."""
    several = chunks.groupBy("conv_id").agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low < high")
    ranges = staged(several.withColumnRenamed("conv_id", "of"), "conversation-ranges")
    end = F.array(*map(F.lit, _level(END)))
    parts = chunks.join(ranges, F.col("conv_id").eqNullSafe(F.col("of")))
    known = staged(parts.select("chunk", "low", "high", "kinds", "start", end.alias("end")), "conversation-parts")
    follow = F.expr("lead(start) OVER (PARTITION BY low ORDER BY chunk)")
    while True:
        wanted = known.withColumn("next", F.coalesce(follow, end))
        wrong = staged(wanted.where(F.col("next") != F.col("end")).select("chunk", "kinds", "next", "end", "start"), "conversation-reruns")
        if wrong.isEmpty():
            break
        again = wrong.mapInArrow(_rerun, "chunk long, end array<int>, start array<int>")
        renewed = known.alias("k").join(again.alias("a"), "chunk", "left").select(
            "chunk", "low", "high", "kinds", *(F.coalesce(f"a.{c}", f"k.{c}").alias(c) for c in ("start", "end")))
        known = staged(renewed, "conversation-parts")
    maps = known.join(known.select("chunk", "kinds", "end").mapInArrow(_exits, "chunk long, exits array<int>"), "chunk")
    ordered = maps.select("low", "chunk", (F.col("low") == F.col("chunk")).alias("opens"), "exits").repartition("low").sortWithinPartitions("low", "chunk")
    entries = ordered.mapInArrow(_entered, "chunk long, entry int")
    return staged(known.join(entries, "chunk").select("chunk", "end", "entry", (F.col("chunk") == F.col("high")).alias("last")), "conversation-stitches")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read off the edits of each chunk and apply them."""
    for batch in batches:
        audits, costs, roles, texts = [], [], [], []
        columns = (batch[c].to_pylist() for c in ("kinds", "end", "entry", "last", "roles", "texts"))
        for kinds, end, state, last, old_roles, old_texts in zip(*columns):
            vectors, audit, cost, new = _vectors(kinds, tuple(end)), [], 0, []
            for kind, after, role, text in zip(kinds, vectors[1:], old_roles, old_texts):
                edits, to, price = _edits(kind, after, state)
                for edit in edits:
                    if edit == "I":
                        state = NEXT_SPEAKER[state]
                        new.append((ROLES[state], ""))
                if edits[-1] != "D":
                    new.append((role if edits[-1] == "K" else ROLES[to], text))
                audit.append(edits)
                state, cost = to, cost + price
            while last and END[state]:
                state, cost = NEXT_SPEAKER[state], cost + INSERT
                audit.append("I")
                new.append((ROLES[state], ""))
            audits.append("".join(audit))
            costs.append(cost)
            roles.append([r for r, _ in new])
            texts.append([t for _, t in new])
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["chunk"], batch["kinds"], batch["turns"], pa.array(audits, pa.string()), pa.array(costs, pa.int64()),
             pa.array(roles, pa.list_(pa.string())), pa.array(texts, pa.list_(pa.string()))],
            ["conv_id", "chunk", "kinds", "turns", "audit", "cost", "roles", "texts"])


def repaired_chunks(turns: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Repaired conversations in runs: ``conv_id, chunk, kinds, turns, audit, cost, roles, texts``.

    ``kinds`` and ``turns`` describe the turns found, ``audit`` has the edits,
    and ``roles`` and ``texts`` the turns that result.  Other columns are ignored.
    """
    ship_package(turns.sparkSession)
    chunks = staged(chunked(numbered_turns(turns), chunk), "conversation-chunks")
    joined = chunks.join(stitched(chunks), "chunk", "left")
    whole = joined.select(
        "conv_id", "chunk", "kinds", F.coalesce("end", F.array(*map(F.lit, _level(END)))).alias("end"),
        F.coalesce("entry", F.lit(0)).alias("entry"), F.coalesce("last", F.lit(True)).alias("last"), "turns", "roles", "texts")
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(_repair, f"conv_id {id_type}, chunk long, kinds binary, turns array<long>, audit string, cost long, "
                                     "roles array<string>, texts array<string>")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id, place, role, text``; ``place`` puts a conversation's turns in order."""
    runs = repaired_chunks(turns).select("conv_id", "chunk", F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "new"))
    return runs.select("conv_id", F.struct("chunk", "at").alias("place"), F.col("new.roles").alias("role"), F.col("new.texts").alias("text"))


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_LEGAL = {(1, 2), (2, 3), (3, 2)}


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up each conversation from its runs, which come in order; only counts and a running hash are held."""
    held = None

    def line(h: dict) -> dict:
        gaps = h["turn"] - h["low"] + 1 - h["distinct"] if h["distinct"] else 0
        return {"conv_id": h["conv_id"], "gaps": gaps, "blank": h["faults"][BLANK], "duplicate": h["faults"][DUPLICATE], "truncated": h["faults"][CUT],
                "illegal": h["illegal"], "cost": h["cost"], "audit": "".join(h["audit"]), "repaired_sha256": h["hash"].hexdigest()}

    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held is None or row["conv_id"] != held["conv_id"]:
                if held is not None:
                    done.append(line(held))
                held = {"conv_id": row["conv_id"], "faults": [0] * 4, "illegal": 0, "cost": 0, "audit": [], "hash": hashlib.sha256(),
                        "role": None, "turn": None, "low": None, "distinct": 0, "joint": ""}
            for kind in row["kinds"]:
                fault, role = divmod(kind, 4)
                held["faults"][fault] += 1
                held["illegal"] += held["role"] is not None and (held["role"], role) not in _LEGAL
                held["role"] = role
            for turn in row["turns"]:
                if turn is not None and turn != held["turn"]:
                    held["low"] = turn if held["low"] is None else held["low"]
                    held["turn"], held["distinct"] = turn, held["distinct"] + 1
            for role, text in zip(row["roles"], row["texts"]):
                held["hash"].update(f"{held['joint']}{role}:{text}".encode())
                held["joint"] = "\n"
            held["cost"] += row["cost"]
            held["audit"].append(row["audit"])
        if done:
            yield pa.RecordBatch.from_pylist(done)
    if held is not None:
        yield pa.RecordBatch.from_pylist([line(held)])


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: faults found, edits made and their cost, and a hash of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose
    roles cannot follow each other; the hash is of ``role:text`` lines.  A
    conversation's edits and hash are one value each, so its runs pass through
    one task in order, a run at a time.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    runs = repaired_chunks(turns).repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return runs.mapInArrow(_report, f"conv_id {id_type}, {REPORT}")


def with_silent(report: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add conversations of which no turn is left, with no faults, edits or cost."""
    def absent(column: str) -> Column:
        if column == "repaired_sha256":
            return F.sha2(F.lit(""), 256)
        return F.lit("") if column == "audit" else F.lit(0).cast("long")

    columns = [c for c in report.columns if c != "conv_id"]
    known = conversations.select("conv_id").distinct().alias("c").join(report.alias("r"), F.col("c.conv_id").eqNullSafe(F.col("r.conv_id")), "left")
    return known.select("c.conv_id", *(F.coalesce(f"r.{c}", absent(c)).alias(c) for c in columns))
