"""Reduce a rating history to one current rating per user and movie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rating_date", "loaded_at"]


def current_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the rating that is current.

    Current means the latest ``rating_date`` (a missing date counts oldest),
    then the latest ``loaded_at``, then more stars; rows equal in all three
    collapse to one, so exact repeats and superseded re-ratings disappear.
    Stars are kept as stored.

    The choice is a ``max`` over a struct in a ``groupBy``: structs compare
    field by field with nulls lowest, which is exactly the rule.  The
    aggregation combines map-side before the shuffle, so a user or movie with
    a huge number of rows never lands whole in one task.  Rows without a user
    or movie id are not ratings and are left out.
    """
    latest = F.max(F.struct("rating_date", "loaded_at", "rating")).alias("cur")
    # Stating both keys non-null up front makes every use of this reduction
    # the same plan, so Spark computes its shuffle once and reuses it.
    keyed = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    return keyed.groupBy("user_id", "movie_id").agg(latest).select(
        "user_id",
        "movie_id",
        F.col("cur.rating").alias("rating"),
        F.col("cur.rating_date").alias("rating_date"),
        F.col("cur.loaded_at").alias("loaded_at"),
    )


# The same reduction in SQL, as a common table expression over
# ``movie_ratings``; the reference queries of the tests start from it.
CURRENT_RATINGS_SQL = """
current_ratings AS (
  SELECT user_id, movie_id, rating, rating_date, loaded_at
  FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY user_id, movie_id
      ORDER BY rating_date DESC NULLS LAST, loaded_at DESC, rating DESC) AS rn
    FROM movie_ratings) ranked
  WHERE rn = 1
)"""
