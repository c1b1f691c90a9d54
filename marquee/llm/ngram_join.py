"""Link documents whose sets of word n-grams have a high Jaccard similarity.

The global order of n-grams is cut into fragments.  A first pass sends every
document's n-grams to their fragments, packed as arrays, to learn which of them
occur in several documents.  Most documents have too few of those to reach the
threshold with anyone and are done.  The others are paired through their rarest
n-grams, each pair's overlap is counted fragment by fragment, and the partial
counts are summed.

Copies are never expanded into all pairs.  Documents with equal sets are one
node.  Candidates are first compared with one partner per n-gram, the one whose
own n-grams are the most common: in a group of edited copies that is the text
closest to all others, so that nearly every link of the group leads to it.
Nodes that share a rare n-gram and are still in different components are then
paired with each other, unless small bitmaps of their sets already prove that
they differ too much.  Every link between
components is found that way, and no cap is set on partners.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.staging import document_key, documents, same_document, small_side, staged
from marquee.llm.words import hashed_words, shingle_sets
from marquee.operators.graph import connected_components
from marquee.session import ship_package

WIDTH = 5
PERCENT = 75
# N-grams that a task packs at once.
BLOCK = 500_000
# N-grams that a fragment holds on average.
FRAGMENT = 2_000_000
# Fragments in which overlaps of candidate pairs are counted: 2**3.
PART_BITS = 3
# 64-bit words in the bitmap of a set.
SKETCH_WORDS = 32


def _set_hashes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit value per set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(sets * (sets >> np.uint64(7) | np.uint64(1)), dtype=np.uint64)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def ngram_profile(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per document: key, ``n_shingles``, and ``node``, which equal sets share; null for an empty set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, hashes, bounds in hashed_words(batch.column("text")):
                sets, bounds = shingle_sets(hashes, bounds, width)
                sizes.append(np.diff(bounds))
                nodes.append(_set_hashes(sets, bounds))
            size, node = np.concatenate(sizes), np.concatenate(nodes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(size), pa.array(node, mask=size == 0)],
                ["doc_id", "text_key", "n_shingles", "node"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(*document_key(), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(profile, f"doc_id {id_type}, text_key long, n_shingles long, node long")


_PACKED = "block long, fragment int, owners binary, ngrams binary, nodes binary, sizes binary"


def packed_ngrams(docs: DataFrame, fragments: int, width: int = WIDTH) -> DataFrame:
    """Sets of many documents at a time, cut by fragment; one row per block and fragment that it has n-grams in."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, number = [], 0, 0

        def flush() -> pa.RecordBatch:
            ngrams = np.concatenate([s for s, _ in held])
            sizes = np.concatenate([np.diff(b) for _, b in held])
            nodes = np.concatenate([_set_hashes(s, b) for s, b in held])
            # Fragments are equal ranges of the hash order.
            fragment = ((ngrams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.uint32)
            order = np.argsort(fragment, kind="stable")
            cuts = np.searchsorted(fragment[order], np.arange(fragments + 1))
            owners = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)[order]
            ngrams = ngrams[order]
            block = (TaskContext.get().partitionId() << 24) + number
            rows = []
            for f in range(fragments):
                a, b = cuts[f], cuts[f + 1]
                own = f == block % fragments
                if a == b and not own:
                    continue
                rows.append({"block": block, "fragment": f, "owners": owners[a:b].tobytes(), "ngrams": ngrams[a:b].tobytes(),
                             "nodes": nodes.tobytes() if own else None, "sizes": sizes.tobytes() if own else None})
            return pa.RecordBatch.from_pylist(rows, _packed_schema())

        for batch in batches:
            for _, hashes, bounds in hashed_words(batch.column("text")):
                held.append(shingle_sets(hashes, bounds, width))
                count += len(held[-1][0])
                if count >= BLOCK:
                    yield flush()
                    held, count, number = [], 0, number + 1
        if held:
            yield flush()

    return docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pack, _PACKED)


def _packed_schema() -> pa.Schema:
    return pa.schema([("block", pa.int64()), ("fragment", pa.int32()), *((c, pa.binary()) for c in ("owners", "ngrams", "nodes", "sizes"))])


def _keep_shared(table: pa.Table) -> pa.Table:
    """Of one fragment, the n-grams that several documents have, with their counts in ``fragment``'s place."""
    ngrams = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["ngrams"]]
    every = np.concatenate(ngrams)
    order = np.argsort(every)
    ranked = every[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, int)
    runs = np.diff(np.concatenate([starts, [len(ranked)]]))
    counts = np.empty(len(every), np.uint32)
    counts[order] = np.repeat(runs, runs)
    rows, at = [], 0
    for i, part in enumerate(ngrams):
        count = counts[at:at + len(part)]
        at += len(part)
        keep = count > 1
        owners = np.frombuffer(table["owners"][i].as_buffer(), np.uint32)
        rows.append({"block": table["block"][i].as_py(), "owners": owners[keep].tobytes(), "ngrams": part[keep].tobytes(),
                     "counts": count[keep].tobytes(), "nodes": table["nodes"][i].as_py(), "sizes": table["sizes"][i].as_py()})
    names = ("owners", "ngrams", "counts", "nodes", "sizes")
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in names)]))


def _sketches(ngrams: np.ndarray, offsets: np.ndarray, at_once: int = 4096) -> np.ndarray:
    """A bitmap per set with one bit for each hash position that its n-grams fall on."""
    n_bits, out = 64 * SKETCH_WORDS, [np.zeros(0, np.int64)]
    for first in range(0, len(offsets) - 1, at_once):
        bounds = offsets[first:first + at_once + 1]
        bits = np.zeros((len(bounds) - 1, n_bits), dtype=bool)
        bits[np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), ngrams[bounds[0]:bounds[-1]] % np.uint64(n_bits)] = True
        out.append(np.packbits(bits, axis=1).reshape(-1).view(np.int64))
    return np.concatenate(out)


def _regroup(percent: int):
    """Put a block's documents together again, leaving out those that cannot reach the threshold."""

    def regroup(table: pa.Table) -> pa.Table:
        join = lambda name, kind: np.frombuffer(b"".join(x.as_py() for x in table[name] if x.is_valid), kind)
        owners, ngrams, counts = join("owners", np.uint32), join("ngrams", np.uint64), join("counts", np.uint32)
        nodes, sizes = join("nodes", np.int64), join("sizes", np.int64)
        shared = np.bincount(owners, minlength=len(nodes))
        kept = (100 * shared >= percent * sizes) & (sizes > 0)
        chosen = kept[owners]
        owners, ngrams, counts = owners[chosen], ngrams[chosen], counts[chosen]
        order = np.lexsort((ngrams, counts, owners))
        offsets = np.concatenate([[0], np.cumsum(shared[kept])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ngrams[order].view(np.int64)))
        # How common a set's n-grams are, on average: highest for the text that others are edited copies of.
        central = np.bincount(owners, np.log2(counts), minlength=len(nodes))[kept] / sizes[kept]
        sketch = _sketches(ngrams[order], offsets)
        sketches = pa.ListArray.from_arrays(pa.array(np.arange(kept.sum() + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(sketch))
        return pa.table({"node": nodes[kept], "n": sizes[kept], "central": central, "shared": lists, "sketch": sketches})

    return regroup


def candidate_sets(docs: DataFrame, total: int, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Sets that may have a similar one: ``node, n, central, shared, sketch``.

    ``shared`` has the n-grams that other sets have too, in global order, rarest first.
    """
    packed = packed_ngrams(docs, total // FRAGMENT + 1, width)
    counted = packed.groupBy("fragment").applyInArrow(
        _keep_shared, "block long, owners binary, ngrams binary, counts binary, nodes binary, sizes binary")
    sets = counted.groupBy("block").applyInArrow(_regroup(percent), "node long, n long, central double, shared array<long>, sketch array<long>")
    return sets.groupBy("node").agg(*(F.first(c).alias(c) for c in ("n", "central", "shared", "sketch")))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets could be similar if all shared n-grams of the poorer one were common."""
    both = percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))
    most = F.least(F.col(f"{a}.s"), F.col(f"{b}.s"))
    # What follows the first common n-gram in either set must hold the rest of the overlap.
    rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.pos"), F.col(f"{b}.n") - F.col(f"{b}.pos"))
    return F.least(most, rest) * (100 + percent) >= both


def _still_may_link(a: str, b: str, percent: int) -> Column:
    """The same, less the n-grams that fall on positions where the other set has none."""
    missing = lambda x, y: sum(F.bit_count(F.col(f"{x}.w{i}").bitwiseAND(F.bitwise_not(F.col(f"{y}.w{i}")))) for i in range(SKETCH_WORDS))
    most = F.least(F.col(f"{a}.s") - missing(a, b), F.col(f"{b}.s") - missing(b, a))
    return most * (100 + percent) >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _ordered(x: str, y: str) -> list[Column]:
    """The pair of two aliased nodes, lower one first."""
    return [F.least(f"{x}.node", f"{y}.node").alias("a"), F.greatest(f"{x}.node", f"{y}.node").alias("b")]


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of pairs ``(a, b)``, those at or above the threshold: overlaps are counted per fragment and summed."""
    part = F.shiftright(F.col("ngram"), 64 - PART_BITS)
    pieces = sets.select("node", "n", F.explode("shared").alias("ngram")).groupBy("node", "n", part.alias("part")).agg(
        F.collect_list("ngram").alias("piece"))
    pieces = staged(pieces.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi"), "ngram-pieces")
    one = pieces.select(F.col("node").alias("a"), F.col("n").alias("n_a"), "part", F.col("piece").alias("piece_a"))
    other = pieces.select(F.col("node").alias("b"), F.col("n").alias("n_b"), "part", F.col("piece").alias("piece_b"))
    partial = pairs.join(one, "a").join(other, ["b", "part"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("piece_a", "piece_b")).alias("common"))
    summed = partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("common").alias("common"))
    return summed.where(F.col("common") * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def linked_nodes(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Components of similar sets: ``node, component``; sets without a partner are not listed."""
    # Two similar sets share an n-gram among the first of each, in global order.
    first = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shared"))
    entries = staged(sets.select("node", "n", "central", F.size("shared").alias("s"), F.posexplode(
        F.slice("shared", 1, F.greatest(first, F.lit(0)).cast("int"))).alias("at", "ngram")).select(
            "node", "n", "central", "s", "ngram", (F.col("n") - F.col("s") + F.col("at")).alias("pos")), "ngram-prefixes")
    pivots = entries.groupBy("ngram").agg(
        F.max(F.struct("central", "node", "n", "s", "pos")).alias("p"), F.min("node").alias("low"), F.max("node").alias("high")).where(
        "low <> high").select("ngram", "p.*")
    tried = staged(entries.alias("x").join(pivots.alias("y"), "ngram").where("x.node <> y.node").where(
        _may_link("x", "y", percent)).select(*_ordered("x", "y")).distinct(), "ngram-pairs")
    links = staged(similar_pairs(tried, sets, percent), "ngram-links")
    labels = staged(connected_components(links).withColumnRenamed("component_id", "label"), "ngram-labels")

    labelled = entries.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    open_ = labelled.groupBy("ngram").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.max_by("label", F.struct("central", "node")).alias("main")).where("low <> high")
    words = [F.col("sketch")[i].alias(f"w{i}") for i in range(SKETCH_WORDS)]
    labelled = labelled.join(open_.select("ngram", "main"), "ngram").join(sets.select("node", *words), "node")
    # Nodes of an n-gram's main component need no comparison with each other.
    apart = labelled.where("label <> main").alias("x").join(labelled.alias("y"), "ngram").where(
        "x.label <> y.label AND (y.label = y.main OR x.node < y.node)").where(
        _may_link("x", "y", percent) & _still_may_link("x", "y", percent)).select(*_ordered("x", "y")).distinct()
    apart = staged(apart, "ngram-apart")
    left = staged(apart.join(tried, ["a", "b"], "left_anti"), "ngram-pairs")
    more = staged(links.unionByName(similar_pairs(left, sets, percent)), "ngram-links")
    return connected_components(more).withColumnRenamed("component_id", "component")


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Per document: key, ``n_shingles``, ``component`` (null without a link or copy).

    A text shorter than ``width`` words is one n-gram; an empty or null text has
    none and is linked with nothing.
    """
    profile = staged(ngram_profile(docs, width), "ngram-profile")
    total = profile.agg(F.sum("n_shingles")).first()[0] or 0
    sets = staged(candidate_sets(docs, total, width, percent), "ngram-sets")
    nodes = linked_nodes(sets, percent)
    joined = profile.join(nodes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    return staged(joined.select("doc_id", "text_key", "n_shingles", "component"), "ngram-groups")


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One document of every group, the one with the smallest id, and all without a group.

    Of fully repeated rows one stays; columns of any name are kept.
    """
    groups = near_duplicate_groups(docs, width, percent).where("component IS NOT NULL")
    key = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")
    firsts = groups.groupBy("component").agg(F.min(key).alias("first"))
    flagged = groups.groupBy("component", "doc_id", "text_key").agg(F.count("*").alias("rows")).join(firsts, "component")
    is_first = (F.col("text_key") == F.col("first.text_key")) & F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    odd = staged(flagged.where(~is_first | (F.col("rows") > 1)).select("doc_id", "text_key", is_first.alias("stays")), "near-duplicates")
    rows = docs.select(F.struct("*").alias("row"), *document_key())
    alone = rows.alias("d").join(small_side(odd).alias("o"), same_document("d", "o"), "left_anti").select("row.*")
    repeated = odd.where("stays")
    if repeated.isEmpty():
        return alone
    once = rows.alias("d").join(small_side(repeated).alias("o"), same_document("d", "o"), "left_semi").dropDuplicates(["doc_id", "text_key"])
    return alone.unionByName(once.select("row.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of n-grams and the smallest id it is linked with."""
    ship_package(spark)
    groups = near_duplicate_groups(documents(spark, data_dir))
    lowest = groups.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return groups.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))
