"""Every version of each rating, with the span of time in which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ["user_id", "movie_id", "valid_from", "valid_to", "rating", "rating_date"]


def rating_history_versions(ratings: DataFrame) -> DataFrame:
    """One row per version: user_id, movie_id, valid_from, valid_to, rating, rating_date.

    At any time the current rating of a user and movie is chosen among the rows
    loaded by then: the latest date (a missing one is oldest), then the latest
    load, then more stars.  A version begins when that choice changes the stars
    or the date, and ends where the next begins; the last has no end.

    Rows loaded at the same moment are first reduced to the best of them, which
    also combines repeats before anything is shuffled.  A running maximum over
    the load times then is the current rating at each of them.
    """
    keyed = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("loaded_at").isNotNull())
    loads = keyed.groupBy("user_id", "movie_id", "loaded_at").agg(F.max(F.struct("rating_date", "rating")).alias("best"))
    pair = Window.partitionBy("user_id", "movie_id").orderBy("loaded_at")
    latest = F.max(F.struct("best.rating_date", "loaded_at", "best.rating")).over(pair.rowsBetween(Window.unboundedPreceding, 0))
    states = loads.select("user_id", "movie_id", "loaded_at", latest.alias("now")).select(
        "user_id", "movie_id", F.col("loaded_at").alias("valid_from"), F.struct("now.rating", "now.rating_date").alias("now"))
    begun = states.withColumn("before", F.lag("now").over(Window.partitionBy("user_id", "movie_id").orderBy("valid_from"))).where(
        ~F.col("before").eqNullSafe(F.col("now")))
    until = F.lead("valid_from").over(Window.partitionBy("user_id", "movie_id").orderBy("valid_from"))
    return begun.select("user_id", "movie_id", "valid_from", until.alias("valid_to"), "now.rating", "now.rating_date")


def write_rating_versions(ratings: DataFrame, path: str) -> None:
    """Write all versions as a table, those still current apart from the closed ones.

    A report of today reads the ``is_open=true`` part alone.
    """
    versions = rating_history_versions(ratings)
    versions.withColumn("is_open", F.col("valid_to").isNull()).write.mode("overwrite").partitionBy("is_open").parquet(path)


def ratings_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The ratings that were current at a moment: user_id, movie_id, rating, rating_date."""
    at = F.lit(moment)
    current = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(current).select("user_id", "movie_id", "rating", "rating_date")


# Reference SQL over movie_ratings: the current rating after each load, found anew each time.
RATING_HISTORY_VERSIONS_SQL = """
WITH loads AS (SELECT DISTINCT user_id, movie_id, loaded_at FROM movie_ratings),
choices AS (
  SELECT l.user_id, l.movie_id, l.loaded_at, r.rating, r.rating_date,
         ROW_NUMBER() OVER (PARTITION BY l.user_id, l.movie_id, l.loaded_at
                            ORDER BY r.rating_date DESC NULLS LAST, r.loaded_at DESC, r.rating DESC) AS place
  FROM loads l JOIN movie_ratings r
    ON r.user_id = l.user_id AND r.movie_id = l.movie_id AND r.loaded_at <= l.loaded_at),
steps AS (
  SELECT *, ROW_NUMBER() OVER pair AS step, LAG(rating) OVER pair AS old_rating, LAG(rating_date) OVER pair AS old_date
  FROM choices WHERE place = 1
  WINDOW pair AS (PARTITION BY user_id, movie_id ORDER BY loaded_at))
SELECT user_id, movie_id, loaded_at AS valid_from,
       LEAD(loaded_at) OVER (PARTITION BY user_id, movie_id ORDER BY loaded_at) AS valid_to, rating, rating_date
FROM steps WHERE step = 1 OR rating IS DISTINCT FROM old_rating OR rating_date IS DISTINCT FROM old_date"""
