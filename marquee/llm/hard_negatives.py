"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Both steps, finding positives and finding negatives, are joins of query vectors
with all vectors by inner product, and both want only the best few rows of a
score window.  Vectors and queries are dealt into blocks; every pair of blocks
is searched by one task:

* dimensions are ranked by their share of the vectors' energy.  A vector is
  indexed in its leading dimensions only, up to where the norm of the rest
  cannot lift any score to the current threshold;
* partial scores are added up along the index, and vectors whose remaining norm
  cannot close the gap to the threshold are dropped.  The others are scored in
  full;
* the threshold starts high and is lowered for queries whose windows have not
  filled yet, until they have or the window ends.

Scores are sums of integers, so they are exact and ties are real.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged
from marquee.session import ship_package

# Steps per unit of a component when vectors are turned into integers.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this percentage of the positive's score, and at most all of it.
LEAST_PERCENT = 80
ROW_BLOCK = 16_384
QUERY_BLOCK = 1_024
# Queries scored at once, and dimensions indexed together.
STRIP = 128
SPAN = 8
# How far the threshold has come down from the highest to the lowest score, search by search.
LOWERINGS = (0.25, 0.375, 0.5, 0.75, 1.0)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of rows with an id, a label and finite components, as integers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    return vectors.where(kept).select("vec_id", "label", whole.alias("vector"))


def _matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of a matrix, shorter ones filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _tails(matrix: np.ndarray) -> np.ndarray:
    """Norm of what follows the first 0, 1, ... spans of dimensions."""
    squares = np.add.reduceat(matrix.astype(np.float64) ** 2, np.arange(0, matrix.shape[1], SPAN), axis=1)
    rest = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([rest, np.zeros((len(matrix), 1))])) * (1 + 1e-9)


def _reaching(queries: np.ndarray, q_tails: np.ndarray, rows: np.ndarray, tails: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Scores of all rows that reach a query's threshold ``least``; rows that provably don't may be left at the lowest value."""
    spans = tails.shape[1] - 1
    # Spans that each row is indexed in: the rest cannot reach any threshold by itself.
    covered = tails * q_tails.max(axis=0) < least.min()
    depth = np.where(covered.any(axis=1), covered.argmax(axis=1), spans)
    order = np.argsort(-depth, kind="stable")
    depth, rows, tails = depth[order], rows[order], tails[order]
    scores = np.zeros((len(queries), len(rows)), rows.dtype)
    for span in range(spans):
        at = slice(span * SPAN, (span + 1) * SPAN)
        posted = int(np.searchsorted(-depth, -span))
        scores[:, :posted] += queries[:, at] @ rows[:posted, at].T
    remaining = q_tails[:, depth] * tails[np.arange(len(rows)), depth]
    alive = np.flatnonzero((scores + remaining >= least[:, None]).any(axis=0))
    for span in range(spans):
        at = slice(span * SPAN, (span + 1) * SPAN)
        late = alive[depth[alive] <= span]
        if len(late):
            scores[:, late] += queries[:, at] @ rows[late, at].T
    out = np.full(scores.shape, np.iinfo(np.int64).min, np.int64)
    out[:, order[alive]] = scores[:, alive].astype(np.int64)
    return out


def _search(same_label: bool, count: int):
    """The first ``count`` rows of every window of every query, among the rows of one block."""

    def run(table: pa.Table) -> pa.Table:
        is_query = table["windows"].is_valid()
        asked, held = table.filter(is_query), table.filter(pa.compute.invert(is_query))
        found: list[tuple] = []
        if len(asked) and len(held):
            width = max(1, *(pa.compute.max(t["vector"].combine_chunks().value_lengths()).as_py() for t in (asked, held)))
            queries, rows = _matrix(asked["vector"], width), _matrix(held["vector"], width)
            ranked = np.argsort(-(rows.astype(np.float64) ** 2).sum(axis=0), kind="stable")
            queries, rows = queries[:, ranked], rows[:, ranked]
            # Doubles multiply faster and are exact as long as no score can leave 53 bits.
            if float(np.abs(queries).max()) * float(np.abs(rows).max()) * width < 2**53:
                queries, rows = queries.astype(np.float64), rows.astype(np.float64)
            tails, q_tails = _tails(rows), _tails(queries)
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            q_ids, q_labels, windows = asked["vec_id"].to_numpy(), asked["label"].to_numpy(), asked["windows"].to_pylist()
            most = q_tails[:, 0] * tails[:, 0].max()
            top = np.minimum(most, [max(w["high"] for w in ws) for ws in windows])
            bottom = np.maximum(-most, [min(w["low"] for w in ws) for ws in windows])
            for first in range(0, len(queries), STRIP):
                waiting = np.arange(first, min(first + STRIP, len(queries)))
                for lowering in LOWERINGS:
                    least = np.floor(top[waiting] - (top[waiting] - bottom[waiting]) * lowering) - (lowering == 1)
                    scores = _reaching(queries[waiting], q_tails[waiting], rows, tails, least)
                    unfilled = []
                    for q, line, limit in zip(waiting, scores, least):
                        fits = (line >= limit) & ((labels == q_labels[q]) == same_label) & (ids != q_ids[q])
                        places = np.flatnonzero(fits)
                        places = places[np.lexsort((ids[places], -line[places]))]
                        chosen = [places[(line[places] <= w["high"]) & (line[places] >= w["low"])][:count] for w in windows[q]]
                        if lowering < 1 and any(len(c) < count and w["low"] < limit for c, w in zip(chosen, windows[q])):
                            unfilled.append(q)
                        else:
                            found += [(q_ids[q], w["key"], ids[p], line[p]) for w, c in zip(windows[q], chosen) for p in c]
                    waiting = np.array(unfilled, int)
                    if not unfilled:
                        break
        columns = [pa.array(list(c), pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 4
        return pa.table(columns, names=["query_id", "key", "vec_id", "score"])

    return run


def best_in_windows(queries: DataFrame, vectors: DataFrame, same_label: bool, count: int) -> DataFrame:
    """For every query and score window, the first ``count`` rows by score, then lowest id.

    ``queries`` has ``vec_id, label, vector, windows``, where a window is a
    struct of ``key``, ``low`` and ``high``.  Rows are those of ``vectors``
    whose label equals the query's, or differs from it; the query's own id is
    left out.  Returns ``query_id, key, vec_id, score, rank``.
    """
    ship_package(vectors.sparkSession)
    row_blocks = vectors.count() // ROW_BLOCK + 1
    query_blocks = queries.count() // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    columns = ["vec_id", "label", "vector"]
    asked = queries.select(*columns, "windows", block(query_blocks).alias("qb"), every(row_blocks).alias("rb"))
    none = F.lit(None).cast(queries.schema["windows"].dataType).alias("windows")
    held = vectors.select(*columns, none, every(query_blocks).alias("qb"), block(row_blocks).alias("rb"))
    best = asked.unionByName(held).groupBy("qb", "rb").applyInArrow(
        _search(same_label, count), "query_id long, key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Per anchor and positive, the rows of another label that come closest to the positive's score from below.

    An anchor's positives are its first rows of the same label.  Rows without
    an id or label, or with a missing or non-finite component, take no part.
    Ids tell rows apart; a repeated anchor is asked once.  Anchors without
    positives, and positives without a negative in reach, give no row.  Other
    columns are ignored.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    usable = staged(usable_vectors(vectors), "negatives-vectors")
    anchors = usable.where(is_anchor).dropDuplicates(["vec_id"])
    whole = F.array(F.struct(F.lit(0).cast("long").alias("key"), F.lit(-2**63).alias("low"), F.lit(2**63 - 1).alias("high")))
    near = staged(best_in_windows(anchors.withColumn("windows", whole), usable, True, positives).select(
        F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")
    # The lowest whole score that is at least the given percentage.
    low = F.expr(f"({least_percent} * positive_score + 99) div 100")
    windows = near.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("key"), low.alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    far = best_in_windows(anchors.join(windows, "vec_id"), usable, False, negatives)
    return far.select(F.col("query_id").alias("anchor_id"), F.col("key").alias("positive_id"), "rank",
                      F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        near, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
