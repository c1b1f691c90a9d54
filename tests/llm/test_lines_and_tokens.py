"""Repeated passages and token counts, on small made-up rows and all documents of a folder."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import line_dedup, token_counts

DATA = os.environ["TEST_DATA_DIR"]


def test_aligned_runs_are_common_and_in_order():
    rng = random.Random(2)
    for _ in range(500):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        end_a = end_b = 0
        for i, j, n in line_dedup.aligned_runs(a, b):
            assert i >= end_a and j >= end_b and n > 0 and a[i:i + n] == b[j:j + n]
            end_a, end_b = i + n, j + n
    assert line_dedup.aligned_runs([1, 2, 3, 9], [7, 2, 3, 8]) == [(1, 1, 2)]


def test_moved_and_repeated_passages_are_found():
    p, q = [1, 2], [3, 4]
    assert line_dedup.repeated_lines([*p, 9, *q], [8, *q, 7, *p, 6], [15] * 7) == [1, 2, 4, 5]
    assert line_dedup.repeated_lines([5, *p], [8, *p, 7, *p, 6], [15] * 7) == [1, 2, 4, 5]
    rng = random.Random(3)
    for _ in range(500):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(12))] for _ in range(2))
        words = [line * 5 for line in b]
        runs = [range(j, k) for j in range(len(b)) for k in range(j + 1, len(b) + 1)
                if sum(words[j:k]) >= 30 and any(a[i:i + k - j] == b[j:k] for i in range(len(a)))]
        assert line_dedup.repeated_lines(a, b, words) == sorted({n for run in runs for n in run})


def test_passages_go_from_later_documents(spark):
    passage = "\n".join(" ".join(f"p{i}{j}" for j in range(18)) for i in range(3))
    docs = [(1, f"one\n{passage}\nend"), (2, f"two\nshort line\n{passage}"), (3, "short line\nthree"), (4, passage), (5, None), (6, ""),
            (7, "one\nend"), (None, f"{passage}\nlast"), (1, f"one\n{passage}\nend")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("deleted", F.lit("clash"))
    kept = line_dedup.delete_repeated_passages(df)
    assert kept.columns == df.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [docs[0], docs[0], (2, "two\nshort line"), docs[2], docs[4], docs[5], docs[6], (None, "last")], key=str)
    assert line_dedup.delete_repeated_passages(df.limit(0)).count() == 0


def test_a_passage_goes_though_its_lines_first_stood_apart(spark):
    lines = [" ".join(f"w{i}{j}" for j in range(18)) for i in range(3)]
    passage = "\n".join(lines)
    docs = [(1, lines[0]), (2, lines[1]), (3, passage), (4, f"{passage}\nown"), (5, f"{lines[0]}\nother")]
    kept = line_dedup.delete_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [*docs[:3], (4, "own"), docs[4]]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_long_line_is_lost_or_left_twice(spark, folder):
    before = spark.read.parquet(f"{DATA}/{folder}/documents.parquet").select("doc_id", "text").collect()
    after = line_dedup.repeated_passages(spark, f"{DATA}/{folder}").collect()
    assert len(after) == len(before)
    long_lines = lambda rows: Counter(x.strip(" ") for t in {(r.doc_id, r.text) for r in rows if r.text} for x in set(t[1].split("\n")) if len(x.split()) >= 30)
    was, now = long_lines(before), long_lines(after)
    assert set(was) == set(now) and any(n > 1 for n in was.values())
    assert all(n == 1 for n in now.values())


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_tokens_are_counted_across_blocks(spark, scratch, block):
    rng = np.random.default_rng(4)
    files = {"a.bin": [5, 0, 0, 9], "b.bin": [0], "c.bin": [400, 1], "empty.bin": []}
    expected = []
    for name, sizes in files.items():
        ids = np.concatenate([np.append(rng.integers(1, 99, n), 0) for n in sizes] or [np.zeros(0)]).astype("<u2")
        if name == "c.bin":
            ids = ids[:-1]
        ids.tofile(f"{scratch}/{name}")
        expected += [(name, i, n, name != "c.bin" or i < 1) for i, n in enumerate(sizes)]
    got = token_counts.count_tokens(spark, scratch, 0, block_tokens=block).collect()
    assert sorted((r.path.rpartition("/")[2], r.document, r.n_tokens, r.ended) for r in got) == sorted(expected)


def test_written_token_files_count_like_plain_tokenizing(spark, scratch):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    texts = ["", None, "two words", "Line one.\nLine two.", "é\U0001f600" * 50, "two words"]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, file string").repartition(3)
    written = token_counts.write_token_files(docs, f"{scratch}/tokens", vocabulary, 50256)
    counts = token_counts.count_tokens(spark, f"{scratch}/tokens", 50256, block_tokens=7)
    joined = counts.withColumn("file", F.element_at(F.split("path", "/"), -1)).join(written, ["file", "document"])
    encode = token_counts._encoding(vocabulary).encode_ordinary
    assert {r.doc_id: r.n_tokens for r in joined.collect()} == {i * 3: len(encode(t or "")) for i, t in enumerate(texts)}
