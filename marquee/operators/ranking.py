"""Support filters and totally ordered top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_positive(**params: int) -> None:
    """Reject parameters below 1, naming the offending one."""
    for name, value in params.items():
        if not isinstance(value, int) or isinstance(value, bool) or value < 1:
            raise ValueError(f"{name} must be an integer of at least 1, got {value!r}")


def movie_stats(current: DataFrame) -> DataFrame:
    """Per movie: number of current ratings and their unrounded mean stars.

    Count and mean come from one aggregation, combined map-side, so even a
    movie holding a large share of all rows costs one partial row per task.
    ``avg`` divides an exact sum of integers by the count, so equal fractions
    give equal doubles and ties compare exactly.
    """
    return current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
    )


def min_support(stats: DataFrame, min_count: int, count_col: str = "n_ratings") -> DataFrame:
    """Keep rows whose count reaches ``min_count`` (inclusive)."""
    return stats.where(F.col(count_col) >= F.lit(min_count))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of a total order, numbered from 1.

    ``orderBy().limit()`` keeps only ``k`` rows per task before merging, so
    nothing but those rows moves.  The numbering window then sees at most
    ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def with_group_size(df: DataFrame, name: str) -> DataFrame:
    """Attach the row count of a small, bounded DataFrame to each of its rows."""
    return df.withColumn(name, F.count(F.lit(1)).over(Window.partitionBy()))
