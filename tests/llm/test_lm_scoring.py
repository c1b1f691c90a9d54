"""Language-model scores: counts against plain Python, windows and gradients against direct sums."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import lm_scoring as lm

DATA = os.environ["TEST_DATA_DIR"]


def test_every_token_is_scored_once():
    model = lm.train_model([[5, 6, 7] * 40], steps=5)
    for n in (0, 1, 31, 32, 33, 56, 57, 200):
        ids = [5, 6, 7] * 100
        uniform = lm.AttentionModel({k: np.zeros_like(v) for k, v in model.weights.items()}, model.class_of, np.zeros(lm.END + 1))
        assert uniform.score([[1], ids[:n], []])[1] == pytest.approx(-(n + 1) * math.log10(lm.CLASSES), rel=1e-5)
    assert lm.train_model([[5, 6, 7] * 400], steps=200).score([[5, 6, 7] * 50])[0] > -60


def test_counts_are_exact_and_training_helps_on_held_out_documents(spark):
    rows = lm.document_scores(spark, f"{DATA}/sf0.01").collect()
    docs = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
            for r in spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").collect()]
    is_held = lambda d: zlib.crc32(str(d).encode()) % 5 == 1
    counts = Counter(w for d, words in docs if not is_held(d) for w in [*words, None])
    total = sum(counts.values())
    got = {r.doc_id: r for r in rows}
    for d, words in docs:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in [*words, None])
        r = got[d]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (is_held(d), len(words) + 1, sum(counts[w] > 0 for w in [*words, None]), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in rows if r.held_out]
    texts = dict(spark.read.parquet(f"{DATA}/sf0.01/documents.parquet").select("doc_id", "text").collect())
    encode = lm.subwords(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")).encode_ordinary
    learned = [encode(t) for d, t in texts.items() if t and not is_held(d)]
    untrained = lm.train_model(learned, steps=0).score([encode(texts[r.doc_id] or "") for r in held]).sum()
    assert sum(r.score for r in held) > 0.97 * untrained
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_a_frequent_word_is_one_entry_for_each_block(spark):
    docs = spark.createDataFrame([(1, "the " * 50_000 + "end", False), (2, "the end", False), (3, "The new", True)],
                                 "doc_id long, text string, held_out boolean").coalesce(1)
    packed = lm.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    counts = [np.frombuffer(r.counts, np.int64).tolist() for r in packed.where("words IS NOT NULL").collect()]
    assert sorted(sum(counts, [])) == [0, 2, 50_001]
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in lm.score_documents(packed, lm.train_model([], steps=0)).collect()}
    assert got == {"1": (50_002, 50_002, 50_005), "2": (3, 3, 50_005), "3": (3, 2, 50_005)}


def test_gradients_match_finite_differences():
    model = lm.train_model([list(range(300)) * 5], steps=20)
    model.weights = {n: w.astype(np.float64) for n, w in model.weights.items()}
    x = np.random.default_rng(0).integers(0, lm.CLASSES, (3, lm.WINDOW + 1))
    loss = lambda: -model.log_chance(model.forward(x[:, :-1])[-1].reshape(-1, lm.WIDTH), x[:, 1:].ravel()).mean()
    for name, gradient in model.gradients(x[:, :-1], x[:, 1:]).items():
        weight, at = model.weights[name], np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert gradient[at] == pytest.approx((above - loss()) / 2e-5, rel=1e-4)
        weight[at] += 1e-5


def test_the_pass_learns_from_documents_outside_the_start(spark, monkeypatch):
    monkeypatch.setattr(lm, "MODELS_AT_ONCE", 2)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    text = "red green blue yellow " * 4000
    docs = spark.createDataFrame([(i, text, i == 0) for i in range(9)], "doc_id long, text string, held_out boolean").repartition(5)
    packed = lm.pack_documents(docs, vocabulary)
    ids = [lm.subwords(vocabulary).encode_ordinary(text[:880])]
    flat = lm.corpus_model(packed.where("false"), [], steps=0).score(ids)[0]
    assert lm.corpus_model(packed, [], steps=0).score(ids)[0] > 0.5 * flat


def test_texts_share_a_block_and_store_its_words_once(spark):
    docs = spark.createDataFrame([(i, "red green blue " * 20_000 + f"end{i}", i == 0) for i in range(6)],
                                 "doc_id long, text string, held_out boolean").coalesce(1)
    packed = lm.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    counts = [np.frombuffer(r.counts, np.int64).tolist() for r in packed.where("words IS NOT NULL").collect()]
    assert sorted(sum(counts, [])) == [0, 1, 1, 1, 1, 1, 100_000, 100_000, 100_000]
    got = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in lm.score_documents(packed, lm.train_model([], steps=0)).collect()}
    assert got == {str(i): (60_002, 60_002 - (i == 0), 300_010) for i in range(6)}
