"""N-gram similarity groups against comparing all pairs."""

import os
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import ngram_join, words

DATA = os.environ["TEST_DATA_DIR"]


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(docs):
    sets = [(d, shingles(t)) for d, t in docs]
    parent = list(range(len(sets)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = defaultdict(list)
    for i, (_, s) in enumerate(sets):
        for g in s:
            holders[g].append(i)
    common = defaultdict(int)
    for members in holders.values():
        for i, a in enumerate(members):
            for b in members[i + 1:]:
                common[a, b] += 1
    for (a, b), o in common.items():
        if 100 * o >= 75 * (len(sets[a][1]) + len(sets[b][1]) - o):
            parent[find(a)] = find(b)
    low = {}
    for i, (d, _) in enumerate(sets):
        if d is not None:
            low[find(i)] = min(d, low.get(find(i), d))
    return sorted(((d, len(s), low.get(find(i))) for i, (d, s) in enumerate(sets)), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_components_match_all_pairs(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{DATA}/{folder}/documents.parquet").select("doc_id", "text").collect()]
    got = ngram_join.document_components(spark, f"{DATA}/{folder}").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs)


def test_a_large_group_of_drifting_copies(spark):
    """Copies of copies, each with a few words changed, so that only neighbours are similar."""
    rng = random.Random(5)
    text = [f"w{rng.randrange(10**6)}" for _ in range(120)]
    docs = [(0, None), (1, ""), (2, "One two"), (3, "one  TWO"), (4, "É x"), (5, "é x")]
    for i in range(10, 160):
        for _ in range(rng.choice([0, 1, 2, 3, 6])):
            text[rng.randrange(len(text))] = f"w{rng.randrange(10**6)}"
        docs.append((i, " ".join(text)))
    docs += [docs[-1], (None, docs[-1][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("node", F.lit("clash"))
    expected = brute_force(docs)
    groups = ngram_join.near_duplicate_groups(df).collect()
    low = defaultdict(set)
    for r in groups:
        low[r.component].add(r.doc_id)
    got = [(r.doc_id, r.n_shingles, min((d for d in low[r.component] if d is not None)) if r.component is not None else r.doc_id) for r in groups]
    assert sorted(got, key=str) == expected
    kept = ngram_join.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r[2] for r in expected})


def test_empty_table(spark):
    assert ngram_join.drop_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_word_hashes_follow_the_words():
    texts = ["A b  c", None, "", " a\tB\x0bc ", "é É", "x" * 5_000_000 + " b", "a"]
    seen = {}
    for first, hashes, bounds in words.hashed_words(pa.array(texts)):
        for i in range(len(bounds) - 1):
            expected = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[first + i] or ""))
            got = hashes[bounds[i]:bounds[i + 1]].tolist()
            assert len(got) == len(expected)
            for word, value in zip(expected, got):
                assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen) == 6
