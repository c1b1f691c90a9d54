"""Source mixing and exact de-duplication against plain Python on small made-up rows."""

import hashlib
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marquee.llm import exact_dedup, mixing

DATA = os.environ["TEST_DATA_DIR"]

# Made up for the test: copies that differ in white space, nulls, ties and repeated rows.
ROWS = [
    (1, "a b c", "x"), (2, "a  b\tc", "x"), (3, "abc", "y"), (4, "a b d", None), (5, None, None),
    (6, "", "x"), (7, " \n", "y"), (8, "long " * 5000, "z"), (8, "long " * 5000, "z"), (None, "a b d", "y"),
    (9, "a b c", "x"), (10, "A b c", "x"),
]
SCHEMA = "doc_id long, text string, source string"


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for digest, members in groups.items():
        members.sort()
        for i, (*_, doc_id) in enumerate(members):
            out.append((doc_id, members[0][3], len(members), i == 0, digest))
    return sorted(out, key=str)


def test_equal_texts_match_plain_python(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("row", F.lit("clash")).withColumn("digest", F.lit(1))
    assert sorted(map(tuple, exact_dedup.equal_texts(docs).collect()), key=str) == expected_groups(ROWS)


def test_equal_texts_of_an_empty_table(spark):
    assert exact_dedup.equal_texts(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equal_texts_of_all_documents(spark, folder):
    docs = spark.read.parquet(f"{DATA}/{folder}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = exact_dedup.exact_duplicates(spark, f"{DATA}/{folder}").collect()
    assert sorted(map(tuple, got), key=str) == expected_groups(rows)


def test_filter_marks_every_repeated_digest(spark):
    rows = spark.range(3000).select(F.sha2((F.col("id") % 2000).cast("string"), 256).alias("digest"))
    filters = exact_dedup.repeated_hash_filter(rows, 1 << 17)
    marked = exact_dedup.mark_possible_repeats(rows, filters, 1 << 17)
    counts = marked.groupBy("digest").agg(F.count("*").alias("n"), F.max("maybe_repeated").alias("maybe")).collect()
    assert all(r.maybe for r in counts if r.n > 1)
    assert sum(r.maybe for r in counts if r.n == 1) < 50


def water_level(sizes, weights, epochs):
    """Targets by repeated clamping, one source at a time."""
    targets, open_ = {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > epochs * sizes[s]]
        if not over:
            return targets | share
        targets |= {s: epochs * sizes[s] for s in over}
        open_ -= set(over)
    return targets


def test_targets_are_clamped_and_shared_again(spark):
    sizes = {"a": 10, "b": 1000, "c": 40, "d": 5000, None: 3}
    weights = {"a": 5.0, "b": 2.0, "c": 5.0, "d": 1.0, None: 2.0}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.fill_targets(rows, 3).collect()}
    assert got == pytest.approx(water_level(sizes, weights, 3))
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_taken_words_come_near_each_target(spark, folder):
    got = mixing.mixed_sources(spark, f"{DATA}/{folder}").collect()
    docs = spark.read.parquet(f"{DATA}/{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.size) for r in got) == sorted(
        (d.doc_id is None, d.doc_id or 0, len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))) for d in docs)
    sizes, taken, target, largest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r.size)
        assert 0 <= r.taken <= 3 * r.size
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert target == pytest.approx(water_level(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 3))
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed_sources(spark, f"{DATA}/{folder}").collect()))


def test_mixed_documents_keep_their_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("size", F.lit("clash")).withColumn("copies", F.lit(None))
    mixed = mixing.mix_documents(docs, mixing.cycled_weights(docs))
    assert mixed.columns == docs.columns
    assert mixed.count() > 0
    assert mixing.mix_documents(docs.limit(0), mixing.cycled_weights(docs)).count() == 0
