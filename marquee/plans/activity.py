"""Profiles of movies, users, months and star values over the rating history.

All are single aggregations (combined map-side before the shuffle), joined
to the catalogue only after reducing to one row per movie.  Windows appear
only over bounded results (star values, leaderboard rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.current import CURRENT_RATINGS_SQL
from marquee.plans.contrarian import DEFAULT_R, catalogue, leaderboard


def _count() -> F.Column:
    return F.count(F.lit(1))


def ratings_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie: every row counted (n_rows) and distinct raters (n_users)."""
    return ratings.groupBy("movie_id").agg(
        _count().alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Per user: every row counted (n_rows) and distinct movies (n_movies)."""
    return ratings.groupBy("user_id").agg(
        _count().alias("n_rows"), F.count_distinct("movie_id").alias("n_movies")
    )


def ratings_per_user_release_year(current: DataFrame, titles: DataFrame) -> DataFrame:
    """Current ratings of catalogued movies per user and release year (null is a year)."""
    rated = current.join(catalogue(titles), "movie_id")
    return rated.groupBy("user_id", "release_year").agg(_count().alias("n_ratings"))


def user_average_rating(current: DataFrame) -> DataFrame:
    return current.groupBy("user_id").agg(
        _count().alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


def max_rating_per_user(current: DataFrame) -> DataFrame:
    """Per user: highest stars and how many movies got them.

    Star counts per (user, stars) are tiny, so ``max_by`` over them picks the
    count at the highest stars in a hash aggregation.
    """
    per_star = current.groupBy("user_id", "rating").agg(_count().alias("n"))
    return per_star.groupBy("user_id").agg(
        F.max("rating").alias("max_rating"), F.max_by("n", "rating").alias("n_at_max")
    )


def latest_release_year_per_user(current: DataFrame, titles: DataFrame) -> DataFrame:
    """Per user: newest known release year rated and how many movies share it.

    When every year is unknown, max_year is null and the count is of the
    unknown-year movies.
    """
    rated = current.join(catalogue(titles), "movie_id")
    per_year = rated.groupBy("user_id", "release_year").agg(_count().alias("n"))
    grouped = per_year.groupBy("user_id").agg(
        F.max("release_year").alias("max_year"),
        F.max_by("n", "release_year").alias("n_known"),
        F.sum(F.when(F.col("release_year").isNull(), F.col("n"))).alias("n_unknown"),
    )
    return grouped.select(
        "user_id",
        "max_year",
        F.when(F.col("max_year").isNull(), F.col("n_unknown"))
        .otherwise(F.col("n_known"))
        .cast("long")
        .alias("n_at_max_year"),
    )


def movie_rating_histogram(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id", "rating").agg(_count().alias("n_ratings"))


def rating_value_distribution(current: DataFrame) -> DataFrame:
    """Per star value: count, share of all current ratings and whether it is 1..5."""
    per_star = current.groupBy("rating").agg(_count().alias("n_ratings"))
    total = F.sum("n_ratings").over(Window.partitionBy())
    return per_star.select(
        "rating",
        "n_ratings",
        (F.col("n_ratings") / total).alias("share"),
        F.col("rating").between(1, 5).alias("in_range"),
    )


def monthly_rating_volume(current: DataFrame) -> DataFrame:
    dated = current.where(F.col("rating_date").isNotNull())
    month = F.trunc("rating_date", "month").alias("month")
    return dated.groupBy(month).agg(
        _count().alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )


def movie_rating_span(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id").agg(
        _count().alias("n_ratings"),
        F.min("rating_date").alias("first_date"),
        F.max("rating_date").alias("last_date"),
    )


def user_activity_profile(current: DataFrame) -> DataFrame:
    return current.groupBy("user_id").agg(
        _count().alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(F.col("rating") == 5, F.lit(1))).alias("n_top_stars"),
        F.count(F.when(F.col("rating") == 1, F.lit(1))).alias("n_low_stars"),
        F.min("rating_date").alias("first_date"),
        F.max("rating_date").alias("last_date"),
    )


def top_movies_per_release_year(
    current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R, k: int = 3
) -> DataFrame:
    """The k best movies of each known release year among well-supported ones.

    Ranking runs per year over the leaderboard, which has at most one row per
    catalogued movie.
    """
    board = leaderboard(current, titles, min_ratings).where(F.col("release_year").isNotNull())
    by_year = Window.partitionBy("release_year").orderBy(
        F.col("avg_rating").desc(), F.col("title").asc(), F.col("movie_id").asc()
    )
    ranked = board.withColumn("rank_no", F.row_number().over(by_year))
    return ranked.where(F.col("rank_no") <= k).select(
        "release_year", "rank_no", "movie_id", "title", "avg_rating", "n_ratings"
    )


def user_contrarian_score(current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R) -> DataFrame:
    """Per user: mean of (stars minus the movie's average) over well-supported movies."""
    movies = leaderboard(current, titles, min_ratings).select(
        "movie_id", F.col("avg_rating").alias("movie_avg")
    )
    rated = current.join(movies, "movie_id")
    return rated.groupBy("user_id").agg(
        _count().alias("n_rated"),
        F.avg(F.col("rating") - F.col("movie_avg")).alias("score"),
    )


def movie_polarization(current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R) -> DataFrame:
    """Spread of stars for well-supported catalogued movies."""
    stats = current.groupBy("movie_id").agg(
        _count().alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_pop("rating").alias("stddev_rating"),
        F.avg(F.when(F.col("rating") == 1, 1.0).otherwise(0.0)).alias("share_low"),
        F.avg(F.when(F.col("rating") == 5, 1.0).otherwise(0.0)).alias("share_high"),
    )
    supported = stats.where(F.col("n_ratings") >= min_ratings)
    return supported.join(catalogue(titles).select("movie_id"), "movie_id", "left_semi")


def movie_monthly_trend(current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R) -> DataFrame:
    """Per well-supported movie and month: count, mean stars and running count."""
    movies = leaderboard(current, titles, min_ratings).select("movie_id")
    dated = current.where(F.col("rating_date").isNotNull()).join(movies, "movie_id", "left_semi")
    monthly = dated.groupBy("movie_id", F.trunc("rating_date", "month").alias("month")).agg(
        _count().alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    running = Window.partitionBy("movie_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cum_ratings", F.sum("n_ratings").over(running))


# ---------------------------------------------------------------------------
# Reference SQL over movie_ratings and movie_titles for the tests.


def _q(body: str) -> str:
    return f"WITH {CURRENT_RATINGS_SQL}\n{body}"


_BOARD = f"""
movie_stats AS (
  SELECT movie_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM current_ratings GROUP BY movie_id HAVING COUNT(*) >= {DEFAULT_R}),
board AS (
  SELECT s.*, t.release_year, t.title FROM movie_stats s JOIN movie_titles t USING (movie_id))"""

RATINGS_PER_MOVIE_SQL = (
    "SELECT movie_id, COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_users "
    "FROM movie_ratings GROUP BY movie_id"
)
RATINGS_PER_USER_SQL = (
    "SELECT user_id, COUNT(*) AS n_rows, COUNT(DISTINCT movie_id) AS n_movies "
    "FROM movie_ratings GROUP BY user_id"
)
RATINGS_PER_USER_RELEASE_YEAR_SQL = _q(
    """SELECT c.user_id, t.release_year, COUNT(*) AS n_ratings
FROM current_ratings c JOIN movie_titles t ON c.movie_id = t.movie_id
GROUP BY c.user_id, t.release_year"""
)
USER_AVERAGE_RATING_SQL = _q(
    "SELECT user_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating "
    "FROM current_ratings GROUP BY user_id"
)
MAX_RATING_PER_USER_SQL = _q(
    """SELECT user_id, MAX(rating) AS max_rating,
       COUNT(*) FILTER (WHERE rating = max_r) AS n_at_max
FROM (SELECT *, MAX(rating) OVER (PARTITION BY user_id) AS max_r FROM current_ratings) x
GROUP BY user_id"""
)
LATEST_RELEASE_YEAR_PER_USER_SQL = _q(
    """, rated AS (
  SELECT c.user_id, t.release_year FROM current_ratings c JOIN movie_titles t ON c.movie_id = t.movie_id),
per_user AS (SELECT user_id, MAX(release_year) AS max_year FROM rated GROUP BY user_id)
SELECT p.user_id, p.max_year, COUNT(*) AS n_at_max_year
FROM per_user p JOIN rated r ON p.user_id = r.user_id
 AND r.release_year IS NOT DISTINCT FROM p.max_year
GROUP BY p.user_id, p.max_year"""
)
MOVIE_RATING_HISTOGRAM_SQL = _q(
    "SELECT movie_id, rating, COUNT(*) AS n_ratings FROM current_ratings GROUP BY movie_id, rating"
)
RATING_VALUE_DISTRIBUTION_SQL = _q(
    """SELECT rating, COUNT(*) AS n_ratings,
       CAST(COUNT(*) AS DOUBLE) / (SELECT COUNT(*) FROM current_ratings) AS share,
       rating BETWEEN 1 AND 5 AS in_range
FROM current_ratings GROUP BY rating"""
)
MONTHLY_RATING_VOLUME_SQL = _q(
    """SELECT CAST(date_trunc('month', rating_date) AS DATE) AS month, COUNT(*) AS n_ratings,
       COUNT(DISTINCT user_id) AS n_users, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
FROM current_ratings WHERE rating_date IS NOT NULL GROUP BY 1"""
)
MOVIE_RATING_SPAN_SQL = _q(
    """SELECT movie_id, COUNT(*) AS n_ratings, MIN(rating_date) AS first_date,
       MAX(rating_date) AS last_date
FROM current_ratings GROUP BY movie_id"""
)
USER_ACTIVITY_PROFILE_SQL = _q(
    """SELECT user_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating,
       COUNT(*) FILTER (WHERE rating = 5) AS n_top_stars,
       COUNT(*) FILTER (WHERE rating = 1) AS n_low_stars,
       MIN(rating_date) AS first_date, MAX(rating_date) AS last_date
FROM current_ratings GROUP BY user_id"""
)
TOP_MOVIES_PER_RELEASE_YEAR_SQL = _q(
    ","
    + _BOARD
    + """
SELECT release_year, rank_no, movie_id, title, avg_rating, n_ratings FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY release_year
                               ORDER BY avg_rating DESC, title, movie_id) AS rank_no
  FROM board WHERE release_year IS NOT NULL) x
WHERE rank_no <= 3"""
)
USER_CONTRARIAN_SCORE_SQL = _q(
    ","
    + _BOARD
    + """
SELECT c.user_id, COUNT(*) AS n_rated, AVG(c.rating - b.avg_rating) AS score
FROM current_ratings c JOIN board b ON c.movie_id = b.movie_id
GROUP BY c.user_id"""
)
MOVIE_POLARIZATION_SQL = _q(
    f"""SELECT movie_id, COUNT(*) AS n_ratings, CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating,
       STDDEV_POP(rating) AS stddev_rating,
       CAST(COUNT(*) FILTER (WHERE rating = 1) AS DOUBLE) / COUNT(*) AS share_low,
       CAST(COUNT(*) FILTER (WHERE rating = 5) AS DOUBLE) / COUNT(*) AS share_high
FROM current_ratings WHERE movie_id IN (SELECT movie_id FROM movie_titles)
GROUP BY movie_id HAVING COUNT(*) >= {DEFAULT_R}"""
)
MOVIE_MONTHLY_TREND_SQL = _q(
    ","
    + _BOARD
    + """,
monthly AS (
  SELECT movie_id, CAST(date_trunc('month', rating_date) AS DATE) AS month, COUNT(*) AS n_ratings,
         CAST(SUM(rating) AS DOUBLE) / COUNT(*) AS avg_rating
  FROM current_ratings
  WHERE rating_date IS NOT NULL AND movie_id IN (SELECT movie_id FROM board)
  GROUP BY 1, 2)
SELECT movie_id, month, n_ratings, avg_rating,
       CAST(SUM(n_ratings) OVER (PARTITION BY movie_id ORDER BY month) AS BIGINT) AS cum_ratings
FROM monthly"""
)
