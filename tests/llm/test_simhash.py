"""SimHash groups against a comparison of all pairs, on made-up texts."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import simhash


def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_linked(prints, distance=3):
    """The smallest id reachable from each id, comparing every pair."""
    ids, label = sorted(prints), {}
    for start in ids:
        if start in label:
            continue
        label[start], found = start, [start]
        while found:
            at = found.pop()
            for other in ids:
                if other not in label and (prints[at] ^ prints[other]).bit_count() <= distance:
                    label[other] = start
                    found.append(other)
    return label


@pytest.mark.parametrize("text", [
    None, "", " \t\n", "one", "One TWO", "a b c", "AÉ b c d e\x0bf", "x " * 40, "\U0001f600 y z z z",
])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)


def test_long_text_is_read_piece_by_piece(monkeypatch):
    text = " ".join(random.Random(1).choices(["Ab", "c", "dé", "efgh", "i"], k=3000))
    monkeypatch.setattr(simhash, "PIECE", 50)
    assert simhash.fingerprint(text.encode()) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=400) for _ in range(6)]
    texts = [None, "", "  ", "alone"]
    for i in range(150):
        copy = list(base[i % 6])
        for _ in range(rng.randrange(0, 12)):
            copy[rng.randrange(400)] = rng.choice(words)
        texts.append(" ".join(copy))
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.fingerprint_groups(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    expected = lowest_linked(prints)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert 6 < len(set(expected.values())) < len(set(prints.values()))


def test_crowded_places_are_split_without_losing_links(spark):
    # Every fingerprint shares its upper 40 bits with all others.
    rng = random.Random(3)
    values = sorted({rng.getrandbits(14) for _ in range(500)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.near_links(prints, distance=1, crowd=60).collect()
    assert all((a ^ b).bit_count() <= 1 for a, b in links)
    label = {v: v for v in values}
    for a, b in links:
        old, new = label[a], label[b]
        label = {k: new if v == old else v for k, v in label.items()}
    expected = lowest_linked({v: v for v in values}, 1)
    assert len(set(label.values())) == len(set(expected.values()))
    assert len({(label[v], expected[v]) for v in values}) == len(set(expected.values()))


def test_thresholds_cover_every_pair_within_the_distance():
    rng = np.random.default_rng(2)
    even = np.full((8, 256), 40)
    skewed = np.vstack([np.eye(1, 256, dtype=int) * 10_240, np.full((7, 256), 40)])
    for counts, total in ((even, 10_240), (skewed, 10_240), (even * 10**6, 10_240 * 10**6)):
        parts = simhash.allotted_parts(total, counts)
        assert sum(t + 1 for _, _, t in parts) == simhash.DISTANCE + 1
        masks = [m % 2**64 for m in simhash.meeting_masks(list(range(64)), parts)]
        for _ in range(300):
            difference = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(difference & m == 0 for m in masks)
    # With very many fingerprints fewer, wider parts that allow differences pay off.
    assert any(t > 0 for _, _, t in parts)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b c d")] * 3 + [(2, "a b c d"), (None, "q r s t")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhash.fingerprint_groups(docs).collect()]
    assert sorted(got, key=str) == sorted([(7, 2)] * 3 + [(2, 2), (None, None)], key=str)
    assert simhash.fingerprint_groups(docs.where(F.lit(False))).count() == 0
