"""The project's total orders, as Spark sort expressions.

Every ranking ends in a unique key, so a result never depends on how rows were
split into partitions.  Titles compare by code point: Spark compares strings
by their UTF-8 bytes, which orders them exactly as their code points, so digits
come before capitals and capitals before lower case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def movie_rank_order(avg: str = "avg_rating") -> list[Column]:
    """Best movie first: average descending, newer release, title, movie id."""
    return [
        F.col(avg).desc(),
        F.col("release_year").desc_nulls_last(),
        F.col("title").asc(),
        F.col("movie_id").asc(),
    ]


def contrarian_order(avg: str = "avg_rating") -> list[Column]:
    """Most contrarian user first: lowest average, then lower user id."""
    return [F.col(avg).asc(), F.col("user_id").asc()]


def favourite_key(*carry: str) -> Column:
    """A struct whose minimum is a user's favourite candidate.

    The struct orders a user's top-starred movies: known years before unknown
    ones, newer years first, then title and movie id.  Taking ``min``
    of it in a ``groupBy`` picks the favourite with a partial aggregation on
    each executor instead of sorting all of a user's rows in one task.
    Columns named in ``carry`` ride along after the key.
    """
    return F.struct(
        F.col("release_year").isNull().alias("unknown_year"),
        (-F.col("release_year")).alias("neg_year"),
        F.col("title").alias("title"),
        F.col("movie_id").alias("movie_id"),
        *[F.col(c).alias(c) for c in carry],
    )
