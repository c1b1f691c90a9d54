"""Operators checked against brute force on small hand-built inputs (made up for the tests)."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from marquee import jobs, schemas
from marquee.operators import graph, sketches
from marquee.operators.current import current_ratings
from marquee.plans import contrarian as con
from tests.conftest import data_root


def test_current_rating_rule(spark):
    t = dt.datetime
    rows = [
        (1, 1, 3, None, t(2005, 1, 1)),
        (1, 1, 2, dt.date(2004, 1, 1), t(2004, 1, 2)),
        (2, 1, 4, dt.date(2005, 1, 1), t(2005, 1, 2)),
        (2, 1, 5, dt.date(2005, 1, 1), t(2005, 1, 2)),
        (2, 1, 1, dt.date(2005, 1, 1), t(2005, 1, 5)),
        (3, 1, 4, None, t(2005, 1, 1)),
        (3, 1, 5, None, t(2005, 1, 1)),
        (3, 1, 5, None, t(2005, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schemas.MOVIE_RATINGS)
    got = sorted((r.user_id, r.rating) for r in current_ratings(df).collect())
    assert got == [(1, 2), (2, 1), (3, 5)]


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(40), rng.randrange(60)) for _ in range(70)] + [(1000, 500), (1001, 500), (1001, 501)]
    df = spark.createDataFrame(edges + edges[:5], "user_id long, movie_id int")
    got = {r.movie_id: (r.component_id, r.n_movies) for r in graph.with_component_size(
        graph.bipartite_components(df, "user_id", "movie_id"), "movie_id").collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for _, m in edges:
        groups.setdefault(find(("m", m)), set()).add(m)
    want = {m: (min(g), len(g)) for g in groups.values() for m in g}
    assert got == want
    assert got[501] == (500, 2)


def test_distinct_estimate_bounds(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    est = {r.movie_id: r.est_users for r in jobs.approx_distinct_raters_per_movie(spark, data_dir).collect()}
    exact = {
        r.movie_id: r.n
        for r in jobs.ratings(spark, data_dir).groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(est) == set(exact)
    errors = [abs(est[m] - n) / n for m, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e > 0.05 for e in errors) <= 0.01 * len(errors)


def test_quantile_bounds(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    got = [(r.quantile, r.n_rows) for r in jobs.approx_user_activity_quantiles(spark, data_dir).collect()]
    counts = sorted(r.n for r in jobs.ratings(spark, data_dir).groupBy("user_id").agg(F.count("*").alias("n")).collect())
    n = len(counts)
    for q, v in got:
        assert sum(c < v for c in counts) <= (q + 0.01) * n
        assert sum(c <= v for c in counts) >= (q - 0.01) * n
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_sample_is_repeatable_and_sized(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    a = jobs.sample_ratings(spark, data_dir)
    b = jobs.sample_ratings(spark, data_dir)
    n = jobs.ratings(spark, data_dir).count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 5 * (0.01 * 0.99 * n) ** 0.5
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(jobs.ratings(spark, data_dir)).count() == 0


def test_top_k_is_prefix_and_order_free(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    current = current_ratings(jobs.ratings(spark, data_dir))
    titles = jobs.titles(spark, data_dir)
    tops = [[r.movie_id for r in con.top_movies(current, titles, 50, k).orderBy("rank_no").collect()] for k in (3, 4, 5)]
    assert tops[0] == tops[1][:3] and tops[1] == tops[2][:4]
    shuffled = jobs.ratings(spark, data_dir).orderBy(F.rand(5)).repartition(5)
    a = sorted(con.contrarian_report(shuffled, titles).collect())
    b = sorted(jobs.contrarian_report(spark, data_dir).collect())
    assert a == b


def test_favourite_law(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    cands = jobs._stages(spark, data_dir)["candidates"]
    split = con.split_unique_and_tied(cands).where("not is_tied").select("user_id", F.col("sole_movie_id").alias("movie_id"))
    parts = (
        split.unionByName(con.tie_break_by_year(cands).select("user_id", "movie_id"))
        .unionByName(con.tie_break_by_title(cands).select("user_id", "movie_id"))
    )
    fav = con.favourite_movies(cands).select("user_id", "movie_id")
    assert sorted(parts.collect()) == sorted(fav.collect())


def test_flagship_plan_is_built_in_only(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    plan = jobs.contrarian_report(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "TakeOrderedAndProject" in plan


def test_heavy_hitters_exact(spark):
    df = spark.createDataFrame([(m,) for m in [1] * 50 + [2] * 30 + list(range(3, 23))], "movie_id int")
    got = sorted((r.movie_id, r.est_share) for r in sketches.heavy_hitters(df, "movie_id", 0.2).collect())
    assert got == [(1, 0.5), (2, 0.3)]




def test_components_on_joined_chains(spark):
    """Two runs of 200 movies, joined where their ids are highest, with the lowest ids at the far ends."""
    path = list(range(0, 400, 2)) + list(range(399, 0, -2))
    edges = [(user, movie) for user, pair in enumerate(zip(path, path[1:])) for movie in pair]
    df = spark.createDataFrame(edges, "user_id long, movie_id int")
    got = {r.movie_id: r.component_id for r in graph.bipartite_components(df, "user_id", "movie_id").collect()}
    assert got == {movie: 0 for movie in range(400)}


def test_report_history_equals_reports_on_loaded_prefixes(spark):
    """Each as-of report equals the report over the rows loaded before its cutoff."""
    data_dir = os.path.join(data_root(), "sf0.01")
    history = jobs.ratings(spark, data_dir)
    titles = jobs.titles(spark, data_dir)
    cutoffs = con.year_end_cutoffs(history)
    assert cutoffs[0].year >= 2000 and cutoffs == sorted(cutoffs)
    got = con.contrarian_report_history(history, titles, cutoffs[-3:])
    rows = got.collect()
    for cutoff in cutoffs[-3:]:
        want = con.contrarian_report(history.where(F.col("loaded_at") < F.lit(cutoff)), titles)
        mine = [tuple(r)[1:] for r in rows if r.as_of.replace(tzinfo=None) == cutoff.replace(tzinfo=None)]
        assert sorted(mine) == sorted(tuple(r) for r in want.collect())
    assert {r.as_of.year for r in rows} <= {c.year for c in cutoffs}


def test_current_ratings_on_extreme_values(spark):
    """Brute force over random rows with extreme dates, load times and stars (made up for the test)."""
    rng = random.Random(1)
    utc = dt.timezone.utc
    dates = [None, dt.date(1, 1, 1), dt.date(1900, 1, 1), dt.date(1969, 12, 31), dt.date(2005, 1, 1), dt.date(9999, 12, 31)]
    loads = [
        dt.datetime(1, 1, 2, tzinfo=utc),
        dt.datetime(1960, 1, 1, 0, 0, 0, 1, tzinfo=utc),
        dt.datetime(2005, 1, 1, tzinfo=utc),
        dt.datetime(2005, 1, 1, 0, 0, 0, 1, tzinfo=utc),
        dt.datetime(9999, 12, 30, tzinfo=utc),
    ]
    stars = [-(2**31), 2**31 - 1, 0, 5, -1, None]
    rows = [(rng.randrange(3), rng.randrange(3), rng.choice(stars), rng.choice(dates), rng.choice(loads)) for _ in range(400)]
    got = {(r.user_id, r.movie_id): tuple(r)[2:] for r in current_ratings(
        spark.createDataFrame(rows, schemas.MOVIE_RATINGS)).collect()}

    def rank(row):
        return (row[3] is not None, row[3] or dt.date.min, row[4], row[2] is not None, row[2] or 0)

    best = {}
    for row in rows:
        if (row[0], row[1]) not in best or rank(row) > rank(best[(row[0], row[1])]):
            best[(row[0], row[1])] = row
    want = {(r.user_id, r.movie_id): tuple(r)[2:] for r in spark.createDataFrame(
        list(best.values()), schemas.MOVIE_RATINGS).collect()}
    assert got == want


def test_flagship_reuses_the_current_ratings_shuffle(spark):
    """The history is reduced and shuffled once; later stages reuse that exchange."""
    data_dir = os.path.join(data_root(), "sf0.01")
    df = jobs.contrarian_report(spark, data_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    assert final.count("FileScan parquet [user_id") == 1


def test_favourite_with_the_lowest_storable_stars(spark):
    """The smallest integer has no positive counterpart of its own type."""
    current = spark.createDataFrame([(1, 1, -2147483648, None)], "user_id long, movie_id int, rating int, rating_date date")
    titles = spark.createDataFrame([(1, 2000, "A")], "movie_id int, release_year int, title string")
    assert [r.rating for r in con.favourites_of(current, titles).collect()] == [-2147483648]


def test_sample_does_not_depend_on_how_files_are_split(spark, tmp_path):
    spark.range(0, 40_000, 1, 1).selectExpr("id % 7 AS n").write.option("parquet.block.size", 4096).parquet(f"{tmp_path}/rows")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    counts = []
    try:
        for size in ("128m", "4k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            sample = sketches.bernoulli_sample(spark.read.parquet(f"{tmp_path}/rows"), 0.1, 3)
            counts.append(sorted(map(tuple, sample.groupBy("n").count().collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts[0] == counts[1]
    assert 3700 < sum(n for _, n in counts[0]) < 4300
