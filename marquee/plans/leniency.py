"""Movie scores that do not depend on how generous a movie's raters are.

Every rating is explained as the overall mean plus an offset of its user and
one of its movie.  The offsets are those with the smallest squared error, plus
a penalty on their squares that keeps rarely seen users and movies near 0.

Given the movies' offsets, each user's best offset is a plain average, so users
can be eliminated and only the movies' offsets are searched, by conjugate
gradients.  A step needs one scan of the ratings, stored with one row per user,
and shuffles one partial sum per task and movie.  (Averaging users and movies
in turn would need many more scans: a shift from all users to all movies hardly
changes the error, so it dies out slowly.)

The driver holds a few numbers per rated movie, nothing per user or rating.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import check_positive
from marquee.plans.contrarian import DEFAULT_R, catalogue
from marquee.session import run_folder, ship_package

PENALTY = 5.0
# Largest error of a score, in stars.
PRECISION = 1e-4
# Numbers per movie are kept on the driver and sent to every task: at most 80 MB for each of them.
MOST_MOVIES = 10_000_000


def _user_sums(users: DataFrame, n_movies: int, penalty: float) -> Callable[[np.ndarray | None], np.ndarray]:
    """A function that spreads each user's shrunk mean over the movies they rated, summed per movie.

    The mean is that of the given movie values, or of the user's own ratings
    when none are given.
    """
    context = users.sparkSession.sparkContext

    def spread(values: np.ndarray | None) -> np.ndarray:
        sent = context.broadcast(values)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(n_movies)
            for batch in batches:
                movies, counts = batch["movies"].flatten().to_numpy(), batch["movies"].value_lengths().to_numpy()
                if sent.value is None:
                    sums = batch["total"].to_numpy()
                else:
                    sums = np.add.reduceat(sent.value[movies], np.cumsum(counts) - counts) if len(counts) else np.zeros(0)
                total += np.bincount(movies, np.repeat(sums / (penalty + counts), counts), minlength=n_movies)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["movie", "part"])

        parts = users.mapInArrow(run, "movie long, part double").groupBy("movie").agg(F.sum("part").alias("total"))
        out = np.zeros(n_movies)
        table = parts.toArrow()
        out[table["movie"].to_numpy()] = table["total"].to_numpy()
        sent.unpersist()
        return out

    return spread


def solve_movie_offsets(counts: np.ndarray, sums: np.ndarray, spread: Callable[[np.ndarray | None], np.ndarray],
                        penalty: float = PENALTY, precision: float = PRECISION) -> np.ndarray:
    """Movie offsets within ``precision`` of the best ones.

    ``counts`` and ``sums`` are each movie's ratings and their stars less the
    overall mean.  Rounds go on until the error is proven small: what a full
    averaging round would still change, over one less the factor by which such
    rounds shrink any error.
    """
    weights = counts + penalty
    shrink = float((spread(np.ones(len(counts))) / weights).max(initial=0.0))
    offsets, left = np.zeros(len(counts)), sums - spread(None)
    scaled = left / weights
    direction, size = scaled, float(left @ scaled)
    while np.abs(scaled).max(initial=0.0) > precision * (1 - shrink):
        image = weights * direction - spread(direction)
        step = size / float(direction @ image)
        moved = offsets + step * direction
        if (moved == offsets).all():
            break
        offsets, left = moved, left - step * image
        scaled = left / weights
        size, before = float(left @ scaled), size
        direction = scaled + size / before * direction
    return offsets


def leniency_adjusted_scores(current: DataFrame, titles: DataFrame, min_ratings: int = DEFAULT_R, penalty: float = PENALTY) -> DataFrame:
    """Catalogued movies with enough ratings: movie_id, n_ratings, avg_rating and adjusted_score.

    ``current`` has one rating per user and movie, so that a user's row is no
    longer than the list of movies.  Uncatalogued movies help to judge their
    raters but are not returned.
    """
    check_positive(min_ratings=min_ratings)
    spark = current.sparkSession
    ship_package(spark)
    rated = run_folder(spark, "leniency-ratings")
    current.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating").write.parquet(rated)
    ratings = spark.read.parquet(rated)
    movies = ratings.groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("stars")).orderBy("movie_id").toArrow()
    ids, counts, stars = (movies[c].to_numpy() for c in ("movie_id", "n", "stars"))
    if len(ids) > MOST_MOVIES:
        raise ValueError(f"{len(ids)} rated movies; at most {MOST_MOVIES} offsets are solved at once")
    mean = stars.sum() / max(counts.sum(), 1)

    places = spark.createDataFrame(pa.table({"movie_id": movies["movie_id"], "place": pa.array(np.arange(len(ids)), pa.int32())}))
    packed = run_folder(spark, "leniency-users")
    ratings.join(F.broadcast(places), "movie_id").groupBy("user_id").agg(
        F.collect_list("place").alias("movies"), F.sum(F.col("rating") - F.lit(float(mean))).alias("total")).select("movies", "total").write.parquet(packed)
    offsets = solve_movie_offsets(counts, stars - counts * mean, _user_sums(spark.read.parquet(packed), len(ids), penalty), penalty)

    scores = spark.createDataFrame(pa.table({
        "movie_id": movies["movie_id"], "n_ratings": movies["n"], "avg_rating": pa.array(stars / np.maximum(counts, 1)),
        "adjusted_score": pa.array(mean + offsets)}))
    return scores.where(F.col("n_ratings") >= min_ratings).join(catalogue(titles).select("movie_id"), "movie_id", "left_semi")
