"""Score texts for toxicity with a weighted lexicon.

Texts are first folded: accented, full-width and look-alike letters, and digits
and signs that stand for letters, become plain ones.  Invisible characters go, and
all else between words becomes a space.  An Aho-Corasick
automaton then finds every lexicon stem at the start of a word in one pass, and
the summed weights are divided by the text's length.  A match inside an
exception phrase does not count.  Stems, weights, exceptions and the curve from
density to probability are learned from a bounded sample of labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marquee.llm.staging import documents
from marquee.session import ship_package

# Labelled texts that a lexicon is learned from, at most, per class.
SAMPLE_PER_CLASS = 2000
THRESHOLD = 0.3
STEM_LENGTHS = range(4, 13)
# A stem must follow this many different words in toxic texts, and be this many
# times as frequent there as in clean ones.
MIN_CONTEXTS = 3
MIN_CONTEXT_SHARE = 0.01
MIN_RATIO = 20.0
# Density given to a text without a match.
NO_MATCH = 1e-4

# Look-alikes of Latin letters: Cyrillic, then Greek.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡ", "abekmhopctyxijsdg")) | dict(zip("αβεικνορτυχ", "abeiknoptux"))
DIGITS = dict(zip("0123456789", "oizeasgtbg"))
# Signs that stand for letters, but only between two letters.
SIGNS = {"!": "i", "|": "i", "@": "a", "$": "s"}
_SIGN_IN_WORD = re.compile(r"(?<=[^\W\d_])[!|@$](?=[^\W\d_])")


class _Folding(dict):
    """Character translation, worked out for each character when first met."""

    def __missing__(self, code: int) -> str:
        folded = ""
        for char in unicodedata.normalize("NFKD", chr(code)).lower():
            char = DIGITS.get(char) or HOMOGLYPHS.get(char, char)
            if char.isalpha():
                # l and i are written for each other, and 1 for either.
                folded += "i" if char == "l" else char
            elif unicodedata.category(char) not in ("Mn", "Me", "Cf"):
                folded += " "
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """Words of a text with look-alikes and digits as plain letters, between single spaces."""
    text = _SIGN_IN_WORD.sub(lambda sign: SIGNS[sign[0]], text or "")
    return " " + " ".join(text.translate(_FOLDING).split()) + " "


@dataclass(frozen=True)
class Lexicon:
    """Stems with weights, exception phrases, and a logistic curve over log density."""

    stems: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    bias: float = 4.0

    def score(self, text: str | None) -> float:
        return 1.0 / (1.0 + math.exp(-(self.bias + self.slope * math.log(density(self, text) + NO_MATCH))))


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for stem, weight in lexicon.stems:
        automaton.add_word(f" {stem}", (len(stem), weight))
    for phrase in lexicon.exceptions:
        automaton.add_word(f" {phrase} ", (len(phrase) + 1, None))
    automaton.make_automaton()
    return automaton


def density(lexicon: Lexicon, text: str | None) -> float:
    """Weight of the lexicon's matches per word, leaving out those in exception phrases."""
    folded = fold(text)
    if not lexicon.stems:
        return 0.0
    hits, excused = [], []
    for end, (length, weight) in _automaton(lexicon).iter(folded):
        if weight is None:
            excused.append((end - length, end))
        else:
            hits.append((end - length + 1, weight))
    if excused:
        hits = [(at, w) for at, w in hits if not any(a <= at <= b for a, b in excused)]
    return sum(w for _, w in hits) / max(1, folded.count(" ") - 1)


def _stems(word: str) -> Iterator[str]:
    return (word[:n] for n in STEM_LENGTHS if n <= len(word))


def learn_lexicon(texts: list[str | None], toxic: list[int]) -> Lexicon:
    """Learn stems, exceptions and the curve from labelled texts.

    Support is counted in different preceding words, so a passage that was
    copied many times counts once.  Equal texts with both labels count as toxic.
    """
    known: dict[str, int] = {}
    for text, label in zip(texts, toxic):
        if label is not None:
            folded = fold(text)
            known[folded] = max(known.get(folded, 0), int(label))
    bad = [t.split() for t, y in known.items() if y]
    good = [t.split() for t, y in known.items() if not y]
    in_bad = Counter(s for words in bad for s in {s for w in set(words) for s in _stems(w)})
    in_bad = {s: n for s, n in in_bad.items() if n >= MIN_CONTEXTS}
    in_good = Counter(s for words in good for s in {s for w in set(words) for s in _stems(w) if s in in_bad})
    share = lambda n, of: (n + 0.5) / (of + 1)
    ratio = {s: share(n, len(bad)) / share(in_good[s], len(good)) for s, n in in_bad.items()}
    apart = {s for s in in_bad if ratio[s] >= min(MIN_RATIO, 0.5 * len(good)) and in_good[s] <= 0.01 * len(good)}
    contexts = Counter(s for s, _ in {(s, before) for words in bad for before, w in zip(["", *words], words)
                                      for s in _stems(w) if s in apart})
    enough = max(MIN_CONTEXTS, MIN_CONTEXT_SHARE * len(bad))
    chosen = {s for s in apart if contexts[s] >= enough}
    # A longer stem replaces its beginning where it covers most of the same texts and fewer clean ones.
    chosen -= {s[:n] for s in chosen for n in STEM_LENGTHS if n < len(s) and s[:n] in chosen
               and in_bad[s] > 0.7 * in_bad[s[:n]] and ratio[s] > 2 * ratio[s[:n]]}
    chosen = {s for s in chosen if not any(s[:n] in chosen for n in STEM_LENGTHS if n < len(s))}
    stems = tuple(sorted((s, math.log(ratio[s])) for s in chosen))

    phrases = lambda docs: Counter(p for words in docs for p in {
        f"{a} {b}" for a, b in zip(words, words[1:]) if any(s in chosen for w in (a, b) for s in _stems(w))})
    in_clean, in_toxic = phrases(good), phrases(bad)
    exceptions = tuple(sorted(p for p, n in in_clean.items() if n >= MIN_CONTEXTS and not in_toxic[p]))

    lexicon = Lexicon(stems, exceptions)
    x = np.array([math.log(density(lexicon, t) + NO_MATCH) for t in known])
    slope, bias = fit_curve(x, np.array(list(known.values()), dtype=float))
    return Lexicon(stems, exceptions, slope, bias)


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> tuple[float, float]:
    """Logistic regression of ``y`` on one feature, by Newton steps; its slope and bias."""
    if not len(x):
        return 0.0, -2.0
    a = np.stack([x, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ weights, -30, 30)))
        gradient = a.T @ (p - y) / len(y) + penalty * weights
        curvature = (a * (p * (1 - p))[:, None]).T @ a / len(y) + penalty * np.eye(2)
        weights -= np.linalg.solve(curvature, gradient)
    return float(weights[0]), float(weights[1])


def is_held_out() -> Column:
    """Documents whose labels are kept for testing: a quarter, by a checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def lexicon_from_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> Lexicon:
    """Learn from a repeatable sample of labelled documents, ``per_class`` of each class at most."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~is_held_out())
    chosen = None
    for label in (0, 1):
        one = known.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
        one = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = one if chosen is None else chosen.unionByName(one)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").toPandas()
    return learn_lexicon(rows["text"].tolist(), rows["toxic"].tolist())


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability that a text is toxic; a null or empty text gets that of no match."""

    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lexicon.score).astype(float)

    score.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(score, DoubleType())(F.coalesce(text, F.lit("")))


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Documents that score below the threshold, with their columns as they are."""
    return docs.where(toxicity(F.col("text"), lexicon) < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out part."""
    ship_package(spark)
    docs = documents(spark, data_dir)
    lexicon = lexicon_from_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
