"""Mix document sources to target weights.

Every source gets a share of the corpus in proportion to its weight, but is
repeated ``max_epochs`` times at most.  What a clamped source cannot give is
shared among the others by weight, until no source is above its limit (capped
water-filling).  Documents are then repeated whole: a source wanted 2.3 times
gives every document twice, and a third time those that come first in a seeded
order, up to 0.3 of the source's words.

The seeded order is never sorted as a whole.  Its positions are cut into
slices, running totals of the slices find the one slice in which a source's
share ends, and only that slice's documents are ordered, so a source that
holds most of the corpus is no burden to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.staging import documents, staged, word_count

MAX_EPOCHS = 3
SEED = 17
# Slices of a source's seeded order: 2**12.
SLICE_BITS = 12


def fill_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of ``(source, source_size, weight)``.

    Targets add up to all sizes.  A null or negative weight counts as 0, and a
    source of weight 0 gets nothing.  ``sources`` is read once per pass, and
    the passes end when no further source is clamped.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = (limit <= weight * F.lit(level)) & (weight > 0)
        row = sources.agg(
            F.count(F.when(full, 1)).alias("clamped"),
            F.sum("source_size").alias("all"),
            F.sum(F.when(full, limit)).alias("given"),
            F.sum(F.when(~full, weight)).alias("open_weight"),
        ).first()
        if row["clamped"] == clamped or not row["open_weight"]:
            break
        clamped = row["clamped"]
        level = (row["all"] - (row["given"] or 0.0)) / row["open_weight"]
    return sources.withColumn("target", F.least(limit, weight * F.lit(level)))


def draw_order(seed: int, *columns: str) -> Column:
    """A repeatable pseudo-random position for a row, from its seed and values."""
    return F.xxhash64(F.lit(seed), *columns)


def repetition_plan(rows: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often each source's documents are taken.

    ``rows`` holds ``(source, size, draw)`` per document, ``weights`` holds
    ``(source, weight)``.  Returns ``source, source_size, target, whole, cut``:
    every document is taken ``whole`` times, and once more if its ``draw`` is
    ``cut`` or less.  A null source is a source of its own.
    """
    rows = rows.withColumn("slice", F.shiftright("draw", 64 - SLICE_BITS))
    slices = staged(rows.groupBy("source", "slice").agg(F.sum("size").alias("size")), "mixing-slices")
    totals = slices.groupBy("source").agg(F.sum("size").alias("source_size")).alias("t")
    weighted = totals.join(weights.alias("w"), F.col("t.source").eqNullSafe(F.col("w.source")), "left")
    targets = fill_targets(staged(weighted.select("t.*", "w.weight"), "mixing-sources"), max_epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    targets = targets.withColumn("whole", whole).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size"))

    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        slices.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0))).alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .where("before < rest AND rest <= before + size")
        .select("s.source", "slice", "before", "rest")
    )
    inside = Window.partitionBy("source").orderBy("draw")
    cuts = (
        rows.alias("r")
        .join(ends.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")) & (F.col("r.slice") == F.col("e.slice")))
        .select("r.source", "r.size", "draw", "before", "rest")
        .withColumn("reached", F.col("before") + F.sum("size").over(inside))
        .groupBy("source")
        # The document in which the share ends counts if most of it lies inside.
        .agg(F.max(F.when(F.col("reached") - F.col("size") / 2 <= F.col("rest"), F.col("draw"))).alias("cut"),
             F.min("draw").alias("first"))
        .withColumn("cut", F.coalesce("cut", F.col("first") - 1))
    )
    return staged(
        targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
        .select("t.source", "source_size", "target", "whole", "cut"), "mixing-plan")


def repeated(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``(source, draw, ...)`` with their source's plan and ``copies``."""
    again = F.coalesce((F.col("draw") <= F.col("cut")).cast("int"), F.lit(0))
    return (
        rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
        .select("r.*", "source_size", "target", (F.col("whole") + again).alias("copies"))
    )


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights for distinct sources in code-point order, null last, from a repeating cycle.

    One row per source is ranked, never one per document.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source").distinct().withColumn(
        "weight", F.element_at(F.array(*map(F.lit, cycle)), F.pmod(rank - 1, F.lit(len(cycle))) + 1))


def mix_documents(docs: DataFrame, weights: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every document as often as it is taken, whole.

    Sizes are words.  A null text has size 0; documents of a source without a
    weight are left out.  Columns of any name are kept as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), "source", word_count(F.col("text")).alias("size"),
                       draw_order(seed, "doc_id", "text").alias("draw"))
    plan = repetition_plan(staged(rows.drop("row"), "mixing-sizes"), weights, max_epochs)
    taken = repeated(rows.drop("size"), plan).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words the mix of all sources takes from it."""
    rows = staged(
        documents(spark, data_dir).select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), draw_order(SEED, "doc_id", "text").alias("draw")),
        "mixing-sizes")
    plan = repetition_plan(rows, cycled_weights(rows))
    return repeated(rows, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
