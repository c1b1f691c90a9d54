"""Benchmark search against a brute-force scan of every window."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm import decontamination as dec

DATA = os.environ["TEST_DATA_DIR"]


def split(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items):
    windows = {}
    for item_id, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item_id)
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        w, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                ids = windows.get(tuple(w[i:i + n]))
                if ids:
                    hit.update(range(i, i + n))
                    found |= ids
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(w), len(hit), len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contamination_matches_brute_force(spark, folder):
    read = lambda t, *c: [tuple(r) for r in spark.read.parquet(f"{DATA}/{folder}/{t}.parquet").select(*c).collect()]
    expected = brute_force(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
    got = dec.benchmark_contamination(spark, f"{DATA}/{folder}").drop("n_near").collect()
    assert any(r[2] for r in expected)
    assert sorted(map(tuple, got), key=str) == expected


# Made up for the test: short, repetitive and empty items, and documents around them.
ITEMS = [(1, "one two three"), (2, " ".join("abcdefghijklmno")), (3, "x " * 14), (4, None), (5, "..."), (6, "É a")]
DOCS = [
    (1, "say one TWO, three! one two"), (2, "z " + " ".join("cdefghijklm") + " z"), (3, "x " * 30), (4, None), (5, ""),
    (6, "é a É b"), (7, "é É a"), (7, "É a"), (None, "one two three"), (8, " ".join("abcdefghi")), (9, "three one two"),
    (10, " ".join("bcdefghijklmno") + " " + " ".join("abcdefghijklmno")), (11, "c a b e d f h g i k j l n m o"),
]


def test_odd_items_and_documents(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    leaks = {(r.doc_id, r.text_key): r for r in dec.find_leaks(docs, items).collect()}
    keyed = docs.select("text", *dec.document_key()).collect()
    n_hit = {(r.doc_id, r.text): leaks[r.doc_id, r.text_key].n_hit if (r.doc_id, r.text_key) in leaks else 0 for r in keyed}
    assert n_hit == {(d, t): h for (d, t), h in zip(
        [(d, t) for d, t in DOCS], [next(r[2] for r in brute_force([doc], ITEMS)) for doc in DOCS])}
    near = {r.doc_id for r in leaks.values() if 2 in r.near_ids}
    assert 11 in near
    clean = dec.drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(d for (d, t), h in n_hit.items() if not h)


def test_a_copy_is_near_its_item_however_far_apart_the_rarest_words_are(spark):
    item = [f"w{i}" for i in range(100)]
    common = [w for w in item if w not in ("w0", "w50", "w99")]
    docs = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(common[::-1][::7])), (3, " ".join(common[::2])), (4, " ".join(common[1::2]))], "doc_id long, text string")
    leaks = dec.find_leaks(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert 1 in {r.doc_id for r in leaks if 7 in r.near_ids}


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert dec.drop_contaminated(docs, items.limit(0)).count() == len(DOCS)
    assert dec.drop_contaminated(docs.limit(0), items).count() == 0
