"""Approximate statistics and samples of the rating history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import sketches
from marquee.plans.contrarian import DEFAULT_R, catalogue

ACTIVITY_QUANTILES = [0.5, 0.9, 0.99, 0.999]
HEAVY_SHARE = 0.01
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20060101


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    est = sketches.approx_distinct(ratings, "movie_id", "user_id", "est_users")
    return est.select("movie_id", F.col("est_users").cast("long").alias("est_users"))


def approx_user_activity_quantiles(ratings: DataFrame) -> DataFrame:
    """Quantiles of rows per user (repeats included)."""
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    q = sketches.approx_quantiles(per_user, "n_rows", ACTIVITY_QUANTILES)
    return q.select(F.col("quantile").cast("double"), F.col("value").cast("long").alias("n_rows"))


def approx_heavy_movies(ratings: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    return sketches.heavy_hitters(ratings, "movie_id", min_share)


def approx_median_rating_per_movie(current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R) -> DataFrame:
    """Approximate median stars of catalogued movies with at least R current ratings."""
    stats = current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", 0.5, sketches.QUANTILE_ACCURACY).alias("median_rating"),
    )
    supported = stats.where(F.col("n") >= min_ratings).select(
        "movie_id", F.col("median_rating").cast("int").alias("median_rating")
    )
    return supported.join(catalogue(titles).select("movie_id"), "movie_id", "left_semi")


def sample_ratings(ratings: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    return sketches.bernoulli_sample(ratings, fraction, seed)


# Reference SQL for the one exact member of this family.
APPROX_HEAVY_MOVIES_SQL = f"""SELECT movie_id, est_share FROM (
  SELECT movie_id, CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS est_share
  FROM movie_ratings GROUP BY movie_id) x
WHERE est_share >= {HEAVY_SHARE}"""
