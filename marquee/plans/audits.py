"""Data-quality audits of the rating history and the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.current import CURRENT_RATINGS_SQL, current_ratings
from marquee.plans.contrarian import catalogue

LATE_DAYS = 7
MICROS_PER_DAY = 86_400_000_000


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """The history reduced to one current rating per user and movie."""
    return current_ratings(ratings)


def write_deduped_ratings(ratings: DataFrame, path: str) -> None:
    """Write the de-duplicated history as a Parquet table, replacing earlier output."""
    dedupe_ratings(ratings).write.mode("overwrite").parquet(path)


def duplicate_rating_audit(ratings: DataFrame) -> DataFrame:
    """Pairs rated more than once: how many copies, distinct rows and star values."""
    pair = ["user_id", "movie_id"]
    # Dealt by pair once, the rows need no further shuffle for any of these counts.
    rows = ratings.repartition(*pair).groupBy(*pair, "rating", "rating_date", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    stars = rows.groupBy(*pair, "rating").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_distinct"), F.min("rating_date").alias("first"), F.max("rating_date").alias("last")
    )
    grouped = stars.groupBy(*pair).agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct_rows"),
        F.count("rating").alias("n_distinct_ratings"),
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
    )
    return grouped.where(F.col("n_rows") > 1)


def late_loaded_ratings(ratings: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Rows loaded more than ``late_days`` after the start (UTC) of their rating date.

    Both instants are compared as microseconds since the epoch, so the
    session time zone plays no part.
    """
    loaded_us = F.unix_micros("loaded_at")
    day_start_us = F.unix_date("rating_date").cast("long") * F.lit(MICROS_PER_DAY)
    late = ratings.where(
        F.col("rating_date").isNotNull() & (loaded_us > day_start_us + F.lit(late_days * MICROS_PER_DAY))
    )
    loaded_day = F.floor(loaded_us / F.lit(MICROS_PER_DAY))
    return late.select(
        "user_id",
        "movie_id",
        "rating",
        "rating_date",
        "loaded_at",
        (loaded_day - F.unix_date("rating_date")).cast("int").alias("delay_days"),
    )


def uncatalogued_movies(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Movies with ratings but no catalogue entry: all rows and distinct users."""
    missing = ratings.join(catalogue(titles).select("movie_id"), "movie_id", "left_anti")
    return missing.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def movies_never_rated(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Catalogued movies with no rating row at all.

    The rated ids are reduced to distinct values first (combined map-side),
    so the anti-join meets one row per rated movie instead of every rating.
    """
    rated = ratings.select("movie_id").distinct()
    return catalogue(titles).join(rated, "movie_id", "left_anti")


def ratings_before_release(current: DataFrame, titles: DataFrame) -> DataFrame:
    """Current ratings dated in a year before the movie's known release year."""
    rated = current.join(catalogue(titles), "movie_id")
    early = rated.where(
        F.col("rating_date").isNotNull()
        & F.col("release_year").isNotNull()
        & (F.year("rating_date") < F.col("release_year"))
    )
    return early.select("user_id", "movie_id", "rating_date", "release_year")


def catalogue_title_duplicates(titles: DataFrame) -> DataFrame:
    """Titles held by two or more movie ids, compared exactly."""
    grouped = titles.groupBy("title").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.sort_array(F.collect_list("movie_id")).alias("movie_ids"),
        (
            F.count_distinct("release_year")
            + F.max(F.when(F.col("release_year").isNull(), 1).otherwise(0))
        ).alias("n_years"),
    )
    return grouped.where(F.col("n_movies") > 1)


def release_year_summary(current: DataFrame, titles: DataFrame) -> DataFrame:
    """Per release year: catalogue rows, rated movies, current ratings and mean stars."""
    per_movie = current.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")
    )
    joined = catalogue(titles).join(per_movie, "movie_id", "left")
    grouped = joined.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.count("n").alias("n_rated_movies"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
        F.sum("stars").alias("stars"),
    )
    return grouped.select(
        "release_year",
        "n_movies",
        "n_rated_movies",
        F.col("n_ratings").cast("long").alias("n_ratings"),
        (F.col("stars") / F.col("n_ratings")).cast("double").alias("avg_rating"),
    )


# ---------------------------------------------------------------------------
# Reference SQL for the tests.

DUPLICATE_RATING_AUDIT_SQL = """SELECT user_id, movie_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (rating, rating_date, loaded_at)) AS n_distinct_rows,
       COUNT(DISTINCT rating) AS n_distinct_ratings,
       MIN(rating_date) AS first_date, MAX(rating_date) AS last_date
FROM movie_ratings GROUP BY user_id, movie_id HAVING COUNT(*) > 1"""

LATE_LOADED_RATINGS_SQL = f"""SELECT user_id, movie_id, rating, rating_date, loaded_at,
       CAST(CAST(timezone('UTC', loaded_at) AS DATE) - rating_date AS INTEGER) AS delay_days
FROM movie_ratings
WHERE rating_date IS NOT NULL
  AND loaded_at > CAST(rating_date AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL {LATE_DAYS} DAY"""

UNCATALOGUED_MOVIES_SQL = """SELECT movie_id, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users
FROM movie_ratings WHERE movie_id NOT IN (SELECT movie_id FROM movie_titles)
GROUP BY movie_id"""

MOVIES_NEVER_RATED_SQL = """SELECT movie_id, release_year, title FROM movie_titles
WHERE movie_id NOT IN (SELECT movie_id FROM movie_ratings)"""

DEDUPE_RATINGS_SQL = f"""WITH {CURRENT_RATINGS_SQL}
SELECT user_id, movie_id, rating, rating_date, loaded_at FROM current_ratings"""

RATINGS_BEFORE_RELEASE_SQL = f"""WITH {CURRENT_RATINGS_SQL}
SELECT c.user_id, c.movie_id, c.rating_date, t.release_year
FROM current_ratings c JOIN movie_titles t ON c.movie_id = t.movie_id
WHERE c.rating_date IS NOT NULL AND t.release_year IS NOT NULL
  AND year(c.rating_date) < t.release_year"""

CATALOGUE_TITLE_DUPLICATES_SQL = """SELECT title, COUNT(*) AS n_movies, list_sort(list(movie_id)) AS movie_ids,
       COUNT(DISTINCT COALESCE(CAST(release_year AS VARCHAR), 'null')) AS n_years
FROM movie_titles GROUP BY title HAVING COUNT(*) > 1"""

RELEASE_YEAR_SUMMARY_SQL = f"""WITH {CURRENT_RATINGS_SQL},
per_movie AS (SELECT movie_id, COUNT(*) AS n, SUM(rating) AS stars FROM current_ratings GROUP BY movie_id)
SELECT t.release_year, COUNT(*) AS n_movies, COUNT(p.n) AS n_rated_movies,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS n_ratings,
       CAST(SUM(p.stars) AS DOUBLE) / NULLIF(SUM(p.n), 0) AS avg_rating
FROM movie_titles t LEFT JOIN per_movie p ON t.movie_id = p.movie_id
GROUP BY t.release_year"""
