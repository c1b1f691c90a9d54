"""Leniency-adjusted scores against an exact solve, and rating versions against the ratings current at a time."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from marquee import jobs
from marquee.plans import leniency, versions
from marquee.plans.audits import dedupe_ratings
from marquee.sources.tables import ratings, titles
from tests.conftest import data_root
from tests.oracle import assert_matches


def exact_offsets(rows, penalty):
    """Movie offsets from the normal equations of all offsets at once."""
    users, movies = (sorted({r[i] for r in rows}) for i in (0, 1))
    design = np.zeros((len(rows), len(users) + len(movies)))
    for k, (u, m, _) in enumerate(rows):
        design[k, users.index(u)] = design[k, len(users) + movies.index(m)] = 1
    stars = np.array([r[2] for r in rows], float)
    mean = stars.mean()
    solved = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ (stars - mean))
    return {m: mean + b for m, b in zip(movies, solved[len(users):])}


def test_adjusted_scores_match_an_exact_solve(spark):
    rng = random.Random(3)
    lenient = {u: rng.gauss(0, 1) for u in range(80)}
    rows = [(u, m, max(0, min(6, round(3 + lenient[u] + m % 3 - 1)))) for u in lenient for m in range(30)
            if rng.random() < (0.9 if u < 5 else 0.2) * (1 if lenient[u] > 0 or m % 2 else 0.3)]
    current = spark.createDataFrame(rows, "user_id long, movie_id int, rating int")
    catalogue = spark.createDataFrame([(m, 2000, "x") for m in range(25)] + [(99, None, "unrated")], "movie_id int, release_year int, title string")
    got = leniency.leniency_adjusted_scores(current, catalogue, min_ratings=10).collect()
    exact = exact_offsets(rows, leniency.PENALTY)
    sizes = {m: [s for _, x, s in rows if x == m] for m in range(30)}
    assert {r.movie_id: r.n_ratings for r in got} == {m: len(s) for m, s in sizes.items() if len(s) >= 10 and m < 25}
    for r in got:
        assert r.avg_rating == sum(sizes[r.movie_id]) / len(sizes[r.movie_id])
        assert abs(r.adjusted_score - exact[r.movie_id]) <= leniency.PRECISION


def test_adjusted_scores_obey_their_law_on_given_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    scores = {r.movie_id: r for r in jobs.leniency_adjusted_scores(spark, data_dir).collect()}
    rows = jobs._current(spark, data_dir).select("user_id", "movie_id", "rating").toArrow()
    (users, user), (movies, movie) = (np.unique(rows[c].to_numpy(), return_inverse=True) for c in ("user_id", "movie_id"))
    stars = rows["rating"].to_numpy() - rows["rating"].to_numpy().mean()
    a, b = np.zeros(len(users)), np.zeros(len(movies))
    average = lambda owner, rest: np.bincount(owner, rest) / (leniency.PENALTY + np.bincount(owner))
    for _ in range(2000):
        a = average(user, stars - b[movie])
        b = average(movie, stars - a[user])
    assert len(scores) > 50
    for m, offset in zip(movies, b):
        if m in scores:
            assert scores[m].adjusted_score == pytest.approx(rows["rating"].to_numpy().mean() + offset, abs=2e-4)


def test_no_ratings_no_scores(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    current = jobs._current(spark, data_dir).where("movie_id < 0")
    assert leniency.leniency_adjusted_scores(current, titles(spark, data_dir)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_versions_match_reference_sql(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_matches(jobs.rating_history_versions(spark, data_dir), data_dir, versions.RATING_HISTORY_VERSIONS_SQL)


@pytest.mark.parametrize("moment", [dt.datetime(1999, 1, 1), dt.datetime(2003, 6, 1), dt.datetime(2005, 11, 30, 12), dt.datetime(2030, 1, 1)])
def test_versions_at_a_time_are_the_ratings_current_then(spark, moment):
    history = ratings(spark, os.path.join(data_root(), "odd"))
    then = versions.ratings_as_of(versions.rating_history_versions(history), moment)
    expected = dedupe_ratings(history.where(history.loaded_at <= moment)).drop("loaded_at")
    assert sorted(map(str, then.collect())) == sorted(map(str, expected.select(then.columns).collect()))
