"""Group documents whose SimHash fingerprints differ in few bits.

A fingerprint bit is 1 if more than half of a text's word shingles have it in
their hash.  Pairs are found by the generalised pigeonhole principle: the 64
bits are cut into parts with a threshold each, such that two fingerprints
within the distance allowed must be within the threshold of at least one part.
Bits that tend to agree go into the same part, because apart they would make
several parts unselective.  A dynamic program chooses the cuts and the unequal
thresholds with the fewest expected comparisons, from counts over all
fingerprints.

Fingerprints meet where they agree in a part, but for as many bits as its
threshold allows.  Each such meeting place is searched with numpy and gives
back only the links that hold its groups together, so thousands of copies never
become all their pairs.  Places with very many fingerprints are dealt over
several tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.staging import documents, salted_lookup, staged
from marquee.operators.graph import connected_components
from marquee.session import ship_package

SHINGLE = 3
DISTANCE = 3
BITS = 64
# Bits that cuts between parts keep together.
GROUP = 8
# Bytes of a text that are split into words at once.
PIECE = 1 << 20
# Fingerprints compared in one task where all of them meet.
CROWD = 1 << 16
# Rows that a task searches, on average.
TASK_ROWS = 200_000
# Comparisons that take as long as one more row to shuffle.
ROW_COST = 200

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_hash = partial(xxhash.xxh64_intdigest, seed=42)


def _word_lists(text: bytes, width: int) -> Iterator[list[bytes]]:
    """The words of a text, piece by piece; each piece begins with the last ``width - 1`` words of the one before."""
    held, at = [], 0
    while at < len(text):
        space = _SPACE.search(text, at + PIECE)
        end = space.start() if space else len(text)
        held += text[at:end].split()
        yield held
        held, at = held[len(held) - width + 1:] if len(held) >= width else held, end


def fingerprint(text: bytes, width: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text, A-Z lower-cased; 0 if it has no words.

    A text of fewer than ``width`` words has them all as its one shingle.
    """
    ones, total, words = np.zeros(BITS, np.int64), 0, []
    for words in _word_lists(text.lower(), width):
        n = len(words) - width + 1
        if n > 0:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
            hashes = np.fromiter(map(_hash, shingles), np.uint64, n)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            total += n
    if total == 0:
        return _hash(b" ".join(words)) if words else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """``doc_id, fingerprint`` of whole texts; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_buffer().to_pybytes(), width) for t in batch["text"].cast(pa.large_binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, f"doc_id {id_type}, fingerprint long")


def _counted(prints: DataFrame, cells: int, count) -> np.ndarray:
    """Sum ``count(bits)`` over all fingerprints, where ``bits`` has a row of 64 for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            raw = batch["fingerprint"].to_numpy().view(np.uint8).reshape(-1, 8)
            total += count(np.unpackbits(raw, axis=1, bitorder="little"))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(total)], ["cell", "n"])

    summed = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(cells, np.int64)
    for cell, n in summed.collect():
        out[cell] = n
    return out


def correlated_order(both: np.ndarray, total: int) -> list[int]:
    """The bits in an order that puts correlated ones into the same groups of ``GROUP``.

    ``both[i, j]`` counts the fingerprints in which bits i and j are set.
    """
    share = both / max(total, 1)
    mean = np.diag(share)
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    # A bit that never changes tells nothing apart: it goes with others of its kind.
    tie = np.abs(share - np.outer(mean, mean)) / np.outer(spread, spread) + np.outer(np.abs(2 * mean - 1), np.abs(2 * mean - 1))
    np.fill_diagonal(tie, 0)
    left, order = set(range(BITS)), []
    while left:
        group = order[len(order) // GROUP * GROUP:] or list(left)
        order.append(max(left, key=lambda bit: (tie[bit, group].sum(), -bit)))
        left.remove(order[-1])
    return order


def allotted_parts(total: int, counts: np.ndarray, distance: int = DISTANCE) -> list[tuple[int, int, int]]:
    """Cut the groups into parts ``(first, last, threshold)`` with the least expected work.

    ``counts[g]`` has the frequency of each value of group g.  Thresholds plus
    one add up to ``distance + 1``: then no pair within the distance can miss
    every part.
    """
    groups = len(counts)
    values = np.arange(1 << GROUP)
    apart = np.bitwise_count(values[:, None] ^ values[None, :])
    share = counts / max(total, 1)
    # Chance that two fingerprints differ in 0, 1, ... bits of a group.
    differ = [[float(s @ (apart == d) @ s) for d in range(distance + 1)] for s in share]
    best = {(0, 0): (0.0, [])}
    for last in range(1, groups + 1):
        for spent in range(distance + 2):
            options = []
            for first in range(last):
                chance = np.array([1.0])
                for g in range(first, last):
                    chance = np.convolve(chance, differ[g])[:distance + 1]
                for threshold in range(-1, spent):
                    if (first, spent - threshold - 1) in best:
                        cost, parts = best[first, spent - threshold - 1]
                        width = (last - first) * GROUP
                        rows = comb(width, threshold) if threshold >= 0 else 0
                        # Two fingerprints d bits apart meet once for every choice of free bits that covers those.
                        meetings = sum(chance[d] * comb(width - d, threshold - d) for d in range(threshold + 1))
                        options.append((cost + ROW_COST * rows + total / 2 * meetings, [*parts, (first, last, threshold)]))
            if options:
                best[last, spent] = min(options)
    return [p for p in best[groups, distance + 1][1] if p[2] >= 0]


def meeting_masks(order: list[int], parts: list[tuple[int, int, int]]) -> list[int]:
    """For every part, each way to leave out as many of its bits as its threshold allows."""
    masks = []
    for first, last, threshold in parts:
        bits = order[first * GROUP:last * GROUP]
        masks += [sum(1 << b for b in bits if b not in free) for free in map(set, combinations(bits, threshold))]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _spanning(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that join whatever is within the distance of each other, at most one fewer than there are fingerprints."""
    label = np.arange(len(prints))
    for i in range(len(prints) - 1):
        near = i + 1 + np.flatnonzero(np.bitwise_count(prints[i + 1:] ^ prints[i]) <= distance)
        groups, first = np.unique(label[near], return_index=True)
        new = groups != label[i]
        if new.any():
            yield from ((prints[i], prints[near[j]]) for j in first[new])
            label[np.isin(label, groups[new])] = label[i]


def _links(distance: int, few: int = 32):
    """Links among the fingerprints of each place."""

    def run(table: pa.Table) -> pa.Table:
        place, prints = table["place"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(place, kind="stable")
        place, prints = place[order], prints[order]
        edges = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]]))
        sizes = np.diff(edges)
        a, b = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= few), sizes))
        for step in range(1, few):
            at = at[at + step < len(place)]
            at = at[place[at + step] == place[at]]
            near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
            a.append(prints[near])
            b.append(prints[near + step])
        for i in np.flatnonzero(sizes > few):
            pairs = np.array(list(_spanning(prints[edges[i]:edges[i + 1]], distance)), np.uint64).reshape(-1, 2)
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        return pa.table({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})

    return run


def near_links(prints: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within ``distance`` bits of each other."""
    total = prints.count()
    both = _counted(prints, BITS * BITS, lambda bits: (bits.T.astype(np.float32) @ bits.astype(np.float32)).astype(np.int64).ravel())
    order = correlated_order(both.reshape(BITS, BITS), total)
    groups = BITS // GROUP

    def values(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits[:, order], axis=1, bitorder="little").astype(np.int64)
        return np.bincount((packed + (np.arange(groups) << GROUP)).ravel(), minlength=groups << GROUP)

    counts = _counted(prints, groups << GROUP, values).reshape(groups, 1 << GROUP)
    masks = meeting_masks(order, allotted_parts(total, counts, distance))
    met = prints.select("fingerprint", F.explode(F.array(*map(F.lit, masks))).alias("mask")).select(
        "fingerprint", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("place"))
    met = staged(met, "simhash-places")
    crowded = staged(met.groupBy("place").agg(F.ceil(F.count("*") / crowd).alias("lots")).where("lots > 1"), "simhash-crowds")
    # In a crowded place every lot meets every other, each pair of lots in a place of its own.
    dealt = met.join(F.broadcast(crowded), "place").withColumn("lot", F.pmod(F.xxhash64("fingerprint"), "lots")).select(
        "fingerprint", "place", "lot", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("other")).select(
            "fingerprint", F.xxhash64("place", F.least("lot", "other"), F.greatest("lot", "other")).alias("place"))
    places = met.join(F.broadcast(crowded), "place", "left_anti").select("fingerprint", "place").unionByName(dealt)
    tasks = total * len(masks) // TASK_ROWS + 1
    return places.groupBy(F.pmod("place", F.lit(tasks)).alias("task")).applyInArrow(_links(distance), "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, width: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Per document ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable by links.

    Null and blank texts have fingerprint 0 and are linked like any others.
    Every row gets one back, repeated ones too; other columns are ignored.
    """
    profile = staged(fingerprints(docs, width), "simhash-profile")
    prints = staged(profile.groupBy("fingerprint").agg(F.count("*").alias("rows"), F.min("doc_id").alias("lowest")), "simhash-prints")
    links = staged(near_links(prints, distance), "simhash-links")
    labels = connected_components(links).withColumnRenamed("node", "fingerprint").withColumnRenamed("component_id", "label")
    linked = staged(prints.join(labels, "fingerprint", "left").where("label IS NOT NULL OR rows > 1").withColumn(
        "label", F.coalesce("label", "fingerprint")), "simhash-linked")
    lowest = linked.groupBy("label").agg(F.min("lowest").alias("component_id"))
    known = staged(linked.join(lowest, "label").select("fingerprint", "component_id"), "simhash-components")
    return salted_lookup(profile, known, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its fingerprint in hexadecimal and the smallest id it is linked with."""
    ship_package(spark)
    groups = fingerprint_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
