"""Hard negatives against a plain ranking of all rows, on made-up vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows, every):
    kept = [(i, label, np.floor(256 * np.array(e, np.float32).astype(float)).astype(int)) for i, e, label, _ in rows
            if i is not None and label is not None and e is not None and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for anchor, label, vector in kept:
        if anchor % every:
            continue
        ranked = sorted(((-int(vector @ v), i, other) for i, other, v in kept if i != anchor))
        for positive, p, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive][:5]
            out += [(anchor, p, k + 1, n, -positive, -s) for k, (s, n, _) in enumerate(near)]
    return sorted(out)


def made_up_rows(n, seed=0, width=20):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, width))
    rows = []
    for i in range(n):
        label = int(rng.integers(4))
        rows.append((i, [float(x) for x in (centres[label] + rng.normal(size=width) * 2) * rng.choice([0.1, 1])], label, "x"))
    return rows


def test_matches_plain_ranking_with_ties_and_gaps(spark):
    rows = made_up_rows(300)
    same = rows[10][1]
    rows += [(1000 + i, same, i % 3, "tie") for i in range(40)]
    rows += [(2000, None, 1, ""), (2010, same, None, ""), (2020, [float("nan")] * 20, 1, ""), (2030, [float("inf")] * 20, 1, ""),
             (2040, [None] * 20, 1, ""), (2050, [0.0] * 20, 2, ""), (None, same, 1, "")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = hn.hard_negatives(vectors, F.col("vec_id") % 10 == 0)
    expected = plain_negatives(rows, 10)
    assert sorted(map(tuple, got.collect())) == expected and len(expected) > 300


def test_many_blocks_give_the_same_rows(spark, monkeypatch):
    rows = made_up_rows(400, seed=4)
    monkeypatch.setattr(hn, "ROW_BLOCK", 90)
    monkeypatch.setattr(hn, "QUERY_BLOCK", 15)
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 8 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 8)


def test_dropped_rows_cannot_reach_the_threshold():
    rng = np.random.default_rng(6)
    rows = np.round(rng.normal(size=(500, 24)) * np.geomspace(300, 3, 24))
    queries = np.round(rng.normal(size=(9, 24)) * 100)
    scores = queries @ rows.T
    least = np.quantile(scores, 0.99, axis=1)
    got = hn._reaching(queries, hn._tails(queries), rows, hn._tails(rows), least)
    reach = scores >= least[:, None]
    assert (got[reach] == scores[reach]).all()
    assert (got == np.iinfo(np.int64).min).any()
    assert not ((got >= least[:, None]) & ~reach).any()


def test_large_components_stay_exact(spark):
    rows = [(i, [float(2**20 + i), float(i)], i % 2, "") for i in range(12)]
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 5)


def test_empty_table(spark):
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 5 == 0).count() == 0
