"""Approximate aggregates and sampling with bounded memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1.5% needs 2^13
# registers (about 6 KB) per group and keeps errors under 5% for all but a
# few in ten thousand groups.
DISTINCT_RSD = 0.015

# Rank accuracy of the quantile sketch: the rank error is at most 1/accuracy
# of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: str, value: str, alias: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct ``value`` count per ``group`` (HyperLogLog++)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias(alias))


def approx_quantiles(
    df: DataFrame, value: str, quantiles: Sequence[float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """One row per requested quantile with an approximate value of ``value``.

    The sketch merges per task, so only one small summary per task travels.
    """
    qs = list(quantiles)
    summary = df.agg(F.percentile_approx(value, qs, accuracy).alias("values"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("values").alias("value"))
    return summary.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").alias("value")
    )


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their share.

    Counting per key is an aggregation combined map-side, so every task sends
    one row per key it saw; the share is then exact.  The total comes from a
    window over the (one row per key) counts.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    shares = counts.select(key, (F.col("n") / total).alias("est_share"))
    return shares.where(F.col("est_share") >= F.lit(min_share))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row read from files independently with probability ``fraction``.

    The draw is a hash of the seed, the file's name and the row's place in it,
    so the same rows stay however the files are split into tasks, and repeated
    rows are drawn apart.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 53))
    return df.where(draw < F.lit(int(fraction * (1 << 53))))
