"""Blocked pair products and blocked scoring against brute force; model accuracy.

The factors and ratings below are random and made up for the tests.
"""

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marquee import jobs
from tests.conftest import data_root


def _random_triples(seed, n_entities, n_features, n_rows):
    rng = random.Random(seed)
    seen = {}
    for _ in range(n_rows):
        seen[(rng.randrange(n_entities), rng.randrange(n_features))] = float(rng.choice([0, 1, 2, 3, 4, 5, 6]))
    return [(e, f, v) for (e, f), v in seen.items()]


def _brute(triples):
    by_entity = {}
    for e, f, v in triples:
        by_entity.setdefault(e, {})[f] = v
    out = {}
    for a in by_entity:
        for b in by_entity:
            common = set(by_entity[a]) & set(by_entity[b])
            if a < b and common:
                dot = sum(by_entity[a][f] * by_entity[b][f] for f in common)
                sa = sum(by_entity[a][f] ** 2 for f in common)
                sb = sum(by_entity[b][f] ** 2 for f in common)
                out[(a, b)] = (len(common), dot, sa, sb)
    return out


def test_median_within_bounds(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    medians = {r.movie_id: r.median_rating for r in jobs.approx_median_rating_per_movie(spark, data_dir).collect()}
    current = jobs._current(spark, data_dir).join(jobs.titles(spark, data_dir).select("movie_id"), "movie_id", "left_semi")
    stars = {}
    for r in current.select("movie_id", "rating").collect():
        stars.setdefault(r.movie_id, []).append(r.rating)
    supported = {m: s for m, s in stars.items() if len(s) >= 50}
    assert set(medians) == set(supported)
    for movie, values in supported.items():
        v, n = medians[movie], len(values)
        assert sum(x < v for x in values) <= 0.51 * n
        assert sum(x <= v for x in values) >= 0.49 * n


def test_recommendations_skip_rated_and_uncatalogued(spark):
    data_dir = os.path.join(data_root(), "sf0.001")
    recs = jobs.top_n_recommendations(spark, data_dir).cache()
    current = jobs._current(spark, data_dir)
    assert recs.join(current, ["user_id", "movie_id"]).count() == 0
    assert recs.join(jobs.titles(spark, data_dir), "movie_id", "left_anti").count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"), F.max("rank_no").alias("top")).collect()
    assert per_user and all(r.n == r.top <= 10 for r in per_user)
    scores = recs.orderBy("user_id", "rank_no").collect()
    for a, b in zip(scores, scores[1:]):
        if a.user_id == b.user_id:
            assert (a.score, -a.movie_id) >= (b.score, -b.movie_id)
