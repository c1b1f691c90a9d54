"""Score texts with a small causal self-attention model over subword ids.

The model is trained with numpy on all documents that are not held out.  A bounded
sample gives the starting weights; then every task goes once through the texts it
reads, and the weights of all tasks are averaged.  The model predicts the class of
the next subword; frequent subwords are classes of their own, and
rare ones share classes in which each has its observed share.  It first predicts
the group of the class, then the class in its group, so a token costs two short
sums instead of one over all classes.  Texts are scored in overlapping windows,
many at once, and each token counts in one window only.

Word counts for a unigram baseline cover every document.  Each block of documents
counts its distinct words first, so a frequent word is one entry for each block
when the totals of a fragment of all words are summed in one task.
"""

from __future__ import annotations

import base64
import itertools
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.staging import documents, staged
from marquee.llm.words import hashed_words
from marquee.session import ship_package

# Documents behind the starting weights only; all others follow in the pass over the corpus.
START_DOCUMENTS = 1500
WINDOW, STRIDE = 32, 28
GROUPS, MEMBERS, WIDTH = 64, 64, 32
CLASSES, SHARED_CLASSES, PREDECESSORS = GROUPS * MEMBERS, 512, 256
STEPS, BATCH, RATE = 2000, 96, 0.02
PASS_RATE, PASS_BATCH, MODELS_AT_ONCE = 0.002, 384, 64
UNSEEN = 0.1
WINDOWS_AT_ONCE, CHUNKS_AT_ONCE = 128, 32
# Rows whose choices fit in a core's cache, and words counted together before they are stored.
ROWS_AT_ONCE, BLOCK_WORDS = 2048, 500_000
END = 50256
FRAGMENT_BYTES = 32 << 20
# How the vocabulary's byte pairs split a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def subwords(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def _log_chance(rows: np.ndarray, weights: np.ndarray, bias: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log probability of each row's target; choices run down the columns, where numpy sums fastest."""
    found = []
    for a in range(0, len(target), ROWS_AT_ONCE):
        part = target[a:a + ROWS_AT_ONCE]
        logits = weights.T @ rows[a:a + ROWS_AT_ONCE].T
        logits += bias[:, None]
        logits -= logits.max(axis=0)
        chosen = logits[part, np.arange(len(part))]
        found.append(chosen - np.log(np.exp(logits, out=logits).sum(axis=0)))
    return np.concatenate(found)


def _errors(rows: np.ndarray, weights: np.ndarray, bias: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each choice's probability less 1 for the target, choices down the columns."""
    p = weights.T @ rows.T
    p += bias[:, None]
    p -= p.max(axis=0)
    np.exp(p, out=p)
    p /= p.sum(axis=0)
    p[target, np.arange(len(target))] -= 1
    return p


def _order(numbers: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 65,536, which numpy sorts fastest as 16 bits."""
    return np.argsort(numbers.astype(np.uint16), kind="stable")


def _sums_by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each class."""
    order = _order(classes)
    found, begin = np.unique(classes[order], return_index=True)
    sums = np.zeros((CLASSES, rows.shape[1]), rows.dtype)
    sums[found] = np.add.reduceat(rows.take(order, axis=0), begin, axis=0)
    return sums


def _by_group(classes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that occurs among the classes, with their positions."""
    group = classes // MEMBERS
    order = _order(group)
    bounds = np.searchsorted(group[order], np.arange(GROUPS + 1))
    for g in np.flatnonzero(np.diff(bounds)):
        yield g, order[bounds[g]:bounds[g + 1]]


@dataclass
class AttentionModel:
    """One causal attention head between class embeddings, then a softmax over groups and one inside the group."""

    weights: dict[str, np.ndarray]
    class_of: np.ndarray
    log_share: np.ndarray

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        h = w["embed"].take(x, axis=0)
        h += w["place"][: x.shape[1]]
        q, k, v = h @ (w["q"] / np.float32(np.sqrt(WIDTH))), h @ w["k"], h @ w["v"]
        attention = q @ k.transpose(0, 2, 1)
        # Bounded scores need no shift by their maximum before the exponential.
        np.exp(np.clip(attention, -80, 80, out=attention), out=attention)
        attention *= np.tri(x.shape[1], dtype=attention.dtype)
        attention /= attention.sum(axis=-1, keepdims=True)
        mixed = attention @ v
        mixed += h
        return h, q, k, v, attention, mixed

    def log_chance(self, mixed: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of each row's target class."""
        w = self.weights
        found = _log_chance(mixed, w["groups"], w["group_bias"], target // MEMBERS)
        for g, rows in _by_group(target):
            found[rows] += _log_chance(mixed.take(rows, axis=0), w["members"][g], w["member_bias"][g], target[rows] % MEMBERS)
        return found

    def gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy of the next classes ``y``."""
        w = self.weights
        h, q, k, v, attention, mixed = self.forward(x)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        # Rows in order of their target's group, so that each group is one slice.
        order = _order(y.ravel() // MEMBERS)
        rows, target = flat(mixed).take(order, axis=0), y.ravel()[order]
        group, member = np.divmod(target, MEMBERS)
        d_rows, d_groups, d_group_bias = np.empty_like(rows), np.zeros_like(w["groups"]), np.zeros_like(w["group_bias"])
        for a in range(0, len(rows), ROWS_AT_ONCE):
            part = slice(a, a + ROWS_AT_ONCE)
            error = _errors(rows[part], w["groups"], w["group_bias"], group[part])
            d_rows[part] = error.T @ w["groups"].T
            d_groups += (error @ rows[part]).T
            d_group_bias += error.sum(axis=1)
        d_members, d_member_bias = np.zeros_like(w["members"]), np.zeros_like(w["member_bias"])
        bounds = np.searchsorted(group, np.arange(GROUPS + 1)).tolist()
        for g, (a, b) in enumerate(zip(bounds, bounds[1:])):
            if a < b:
                inner = _errors(rows[a:b], w["members"][g], w["member_bias"][g], member[a:b])
                d_rows[a:b] += inner.T @ w["members"][g].T
                d_members[g], d_member_bias[g] = (inner @ rows[a:b]).T, inner.sum(axis=1)
        d_mixed = np.empty_like(d_rows)
        d_mixed[order] = d_rows
        d_mixed = d_mixed.reshape(mixed.shape)
        d_attention = d_mixed @ v.transpose(0, 2, 1)
        d_attention -= np.einsum("ijk,ijk->ij", d_attention, attention)[:, :, None]
        d_scores = np.multiply(d_attention, attention, out=d_attention)
        # The three projections side by side, so that each product runs once.
        d_all = np.concatenate([d_scores @ (k / np.float32(np.sqrt(WIDTH))), d_scores.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ d_mixed], axis=-1)
        d_h = d_all @ np.concatenate([w["q"], w["k"], w["v"]], axis=1).T
        d_h += d_mixed
        d_q, d_k, d_v = np.split(flat(h).T @ flat(d_all), 3, axis=1)
        found = {"embed": _sums_by_class(x.ravel(), flat(d_h)), "place": d_h.sum(0), "q": d_q, "k": d_k, "v": d_v,
                 "groups": d_groups, "group_bias": d_group_bias,
                 "members": d_members, "member_bias": d_member_bias}
        return {n: g / np.float32(y.size) for n, g in found.items()}

    def learn(self, batches: Iterable[np.ndarray], rate: Callable[[int], float]) -> None:
        """Change the weights by one Adam step for each batch of windows of classes."""
        first, second = ({n: np.zeros_like(w) for n, w in self.weights.items()} for _ in range(2))
        for step, batch in enumerate(batches, 1):
            size = np.float32(rate(step) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step))
            for n, g in self.gradients(batch[:, :-1], batch[:, 1:]).items():
                first[n] += np.float32(0.1) * (g - first[n])
                second[n] += np.float32(0.01) * (g * g - second[n])
                self.weights[n] -= size * first[n] / (np.sqrt(second[n]) + np.float32(1e-8))

    def score(self, ids: list[list[int]]) -> np.ndarray:
        """Log10 probability of each id list and its end."""
        lengths = np.array([len(i) + 1 for i in ids])
        counts = 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE))
        owner = np.repeat(np.arange(len(ids)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        flat = np.concatenate([part for i in ids for part in ([END], np.asarray(i, dtype=np.int64), [END])] + [np.full(WINDOW + 1, END)])
        begin = np.cumsum(lengths + 1) - lengths - 1
        total = np.zeros(len(ids))
        mixed, targets, owners = [], [], []

        def add() -> None:
            target = np.concatenate(targets)
            log_p = self.log_chance(np.concatenate(mixed), self.class_of[target]) + self.log_share[target]
            np.add(total, np.bincount(np.concatenate(owners), log_p / np.log(10), len(ids)), out=total)
            for part in (mixed, targets, owners):
                part.clear()

        for a in range(0, len(owner), WINDOWS_AT_ONCE):
            own, no = owner[a:a + WINDOWS_AT_ONCE], number[a:a + WINDOWS_AT_ONCE]
            at = no[:, None] * STRIDE + np.arange(WINDOW)
            tokens = flat[np.minimum(begin[own][:, None] + np.concatenate([at, at[:, -1:] + 1], axis=1), len(flat) - 1)]
            fresh = (at < lengths[own][:, None]) & ((no[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
            mixed.append(self.forward(self.class_of[tokens[:, :-1]])[-1][fresh])
            targets.append(tokens[:, 1:][fresh])
            owners.append(np.repeat(own, fresh.sum(axis=1)))
            if len(mixed) == CHUNKS_AT_ONCE:
                add()
        if mixed:
            add()
        return total


def _stream(ids: Iterable[np.ndarray | list[int]]) -> np.ndarray:
    """Id lists one after another, each between ends."""
    return np.concatenate([[END], *(part for i in ids for part in (i, [END]))]).astype(np.int64)


def _classes_by_frequency(seen: np.ndarray) -> np.ndarray:
    """The class of each subword: one of its own if frequent, else one shared by subwords of like frequency."""
    ranks = np.argsort(-seen, kind="stable")
    class_of = np.empty(len(seen), dtype=np.int64)
    single = CLASSES - SHARED_CLASSES
    class_of[ranks[:single]] = np.arange(single)
    mass = np.cumsum(seen[ranks[single:]])
    class_of[ranks[single:]] = single + np.minimum(mass / mass[-1] * SHARED_CLASSES, SHARED_CLASSES - 1).astype(int)
    return class_of


def _class_pairs(classes: np.ndarray) -> np.ndarray:
    """How often each class follows each of the most frequent ones, as one flat table."""
    before, after = classes[:-1], classes[1:]
    frequent = before < PREDECESSORS
    return np.bincount(after[frequent] * PREDECESSORS + before[frequent], minlength=CLASSES * PREDECESSORS)


def _grouped_classes(class_of: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Classes renumbered so that those with similar predecessors form a group.

    Halving all classes at the median of one principal direction after another
    gives groups of equal size.
    """
    pairs = pairs.reshape(CLASSES, -1)
    profile = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
    profile -= profile.mean(axis=0)
    directions = profile @ np.linalg.eigh(profile.T @ profile)[1][:, ::-1]
    order = np.arange(CLASSES)
    for level in range(GROUPS.bit_length() - 1):
        halves = order.reshape(2**level, -1)
        order = np.take_along_axis(halves, np.argsort(directions[halves, level], axis=1, kind="stable"), axis=1).ravel()
    return np.argsort(order)[class_of]


def untrained_model(seen: np.ndarray, class_of: np.ndarray, seed: int = 1) -> AttentionModel:
    """A model that knows how frequent each subword is, and nothing of its context."""
    mass = np.bincount(class_of, seen, minlength=CLASSES)
    rng = np.random.default_rng(seed)
    shapes = {"embed": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH),
              "groups": (WIDTH, GROUPS), "members": (GROUPS, WIDTH, MEMBERS)}
    weights = {n: (rng.standard_normal(s) * 0.1).astype(np.float32) for n, s in shapes.items()}
    in_groups = mass.reshape(GROUPS, MEMBERS) + 1e-3
    weights["group_bias"] = np.log(in_groups.sum(axis=1) / in_groups.sum()).astype(np.float32)
    weights["member_bias"] = np.log(in_groups / in_groups.sum(axis=1, keepdims=True)).astype(np.float32)
    return AttentionModel(weights, class_of, np.log(seen / mass[class_of]))


def start_training(model: AttentionModel, ids: list[list[int]], steps: int = STEPS, seed: int = 1) -> AttentionModel:
    """Train on windows drawn from id lists that fit in memory."""
    classes = model.class_of[np.concatenate([_stream(ids), np.full(WINDOW + 1, END)])]
    rng = np.random.default_rng(seed)
    draw = lambda: classes[rng.integers(0, len(classes) - WINDOW, BATCH)[:, None] + np.arange(WINDOW + 1)]
    model.learn((draw() for _ in range(steps)), lambda step: RATE * (1 - step / (steps + 1)))
    return model


def train_model(ids: list[list[int]], steps: int = STEPS) -> AttentionModel:
    """Train on id lists alone; without any, all subwords are equally likely in their class."""
    stream = _stream(ids)
    seen = np.bincount(stream, minlength=END + 1) + UNSEEN
    class_of = _classes_by_frequency(seen)
    return start_training(untrained_model(seen, _grouped_classes(class_of, _class_pairs(class_of[stream]))), ids, steps)


_BLOCKS = "block long, fragment int, doc_ids array<string>, held array<boolean>, n_words array<long>, places binary"


def _by_byte(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second ones, and so on, which compresses best."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _from_bytes(stored: bytes, kind: type) -> np.ndarray:
    """The numbers that :func:`_by_byte` stored."""
    return np.ascontiguousarray(np.frombuffer(stored, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _joined(parts: Iterable[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([*parts, np.zeros(0, kind)])


def _blocks(runs: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[int]]]:
    """Consecutive runs of hashed texts joined to at least ``BLOCK_WORDS`` words, but for the last, with each run's number of texts.

    Most distinct words of a short run return in the next, so long blocks store far fewer.
    """
    held, size = [], 0
    for run in itertools.chain(runs, [None]):
        if held and (run is None or size >= BLOCK_WORDS):
            ends = np.cumsum([0] + [len(h) for _, h, _ in held])
            yield held[0][0], np.concatenate([h for _, h, _ in held]), np.concatenate([[0]] + [b[1:] + e for (_, _, b), e in zip(held, ends)]), [len(b) - 1 for _, _, b in held]
            held, size = [], 0
        if run is not None:
            held.append(run)
            size += len(run[1])


def pack_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Blocks of documents as subwords and distinct words, from rows ``(doc_id, text, held_out)``.

    A block has one row with its documents, where ``places`` leads from each
    word to the block's sorted distinct words.  These follow in one row for each
    fragment, with their counts outside held-out documents.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fragments = size // FRAGMENT_BYTES + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = subwords(vocabulary).encode_ordinary, TaskContext.get().partitionId() << 24
        for batch in batches:
            for first, hashes, bounds, runs in _blocks(hashed_words(batch.column("text"))):
                part = batch.slice(first, len(bounds) - 1)
                held, n_words = part.column("held_out").to_pylist(), np.diff(bounds)
                known, places = np.unique(hashes, return_inverse=True)
                counts = np.bincount(places[np.repeat(~np.array(held, dtype=bool), n_words)], minlength=len(known))
                rows = [{"block": number, "doc_ids": part.column("doc_id").to_pylist(), "held": held, "n_words": n_words.tolist(), "runs": runs,
                         "places": _by_byte(places.astype(np.uint32)),
                         "ids": [np.array(encode(t), dtype=np.uint16).tobytes() for t in part.column("text").to_pylist()]}]
                fragment = ((known >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(fragment, np.arange(fragments + 1))
                rows += [{"block": number, "fragment": f, "words": _by_byte(known[cuts[f]:cuts[f + 1]]), "counts": counts[cuts[f]:cuts[f + 1]].tobytes()}
                         for f in np.flatnonzero(np.diff(cuts)).tolist()]
                yield pa.RecordBatch.from_pylist(rows, schema)
                number += 1

    schema = pa.schema([("block", pa.int64()), ("fragment", pa.int32()), ("doc_ids", pa.list_(pa.string())), ("held", pa.list_(pa.bool_())),
                        ("n_words", pa.list_(pa.int64())), ("places", pa.binary()), ("ids", pa.list_(pa.binary())), ("runs", pa.list_(pa.int32())), ("words", pa.binary()), ("counts", pa.binary())])
    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"), "held_out")
    return staged(rows.mapInArrow(pack, f"{_BLOCKS}, ids array<binary>, runs array<int>, words binary, counts binary"), "packed-documents", compression="zstd")


def _training_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The documents of each run that are not held out, as one stream of subwords."""
    for batch in batches:
        for ids, held, runs in zip(batch.column("ids"), batch.column("held").to_pylist(), batch.column("runs").to_pylist()):
            texts = zip(ids.as_py(), held)
            for n in runs:
                learned = [i for i, h in itertools.islice(texts, n) if not h]
                if learned:
                    yield _stream(np.frombuffer(i, np.uint16) for i in learned)


def _totals(texts: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``count(stream)``, a table of ``size`` numbers, over all training streams."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for stream in _training_streams(batches):
            total += count(stream)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    rows = texts.mapInArrow(add_up, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return total


def _average(table: pa.Table) -> tuple[int, np.ndarray]:
    """Number of windows behind some models, and their mean weights, each counting by its windows."""
    windows = table["windows"].to_numpy()
    return int(windows.sum()), sum(n * np.frombuffer(w.as_py(), np.float32) for n, w in zip(windows / windows.sum(), table["weights"]))


def pass_over_corpus(texts: DataFrame, model: AttentionModel) -> AttentionModel:
    """Train once on every window of all training streams.

    Each task starts from the given weights and goes through the blocks it reads.
    Models are averaged ``MODELS_AT_ONCE`` at a time, so no task or driver ever
    holds more of them, however many tasks there are.
    """

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = AttentionModel({n: w.copy() for n, w in model.weights.items()}, model.class_of, model.log_share)
        seen = 0

        def windows() -> Iterator[np.ndarray]:
            nonlocal seen
            for stream in _training_streams(batches):
                begin = np.arange(0, len(stream) - 1, WINDOW)
                classes = own.class_of[np.concatenate([stream, np.full(WINDOW, END)])]
                begin = np.random.default_rng(len(begin)).permutation(begin)
                seen += len(begin)
                for part in np.array_split(begin, -(-len(begin) // PASS_BATCH)):
                    yield classes[part[:, None] + np.arange(WINDOW + 1)]

        own.learn(windows(), lambda step: PASS_RATE)
        if seen:
            weights = np.concatenate([w.ravel() for w in own.weights.values()])
            yield pa.RecordBatch.from_pylist([{"model": TaskContext.get().partitionId(), "windows": seen, "weights": weights.tobytes()}])

    def merge(table: pa.Table) -> pa.Table:
        windows, weights = _average(table)
        return pa.table({"model": table["model"][:1], "windows": [windows], "weights": [weights.astype(np.float32).tobytes()]})

    row = "model long, windows long, weights binary"
    models = staged(texts.mapInArrow(train, row), "trained-weights")
    while models.count() > MODELS_AT_ONCE:
        models = staged(models.withColumn("model", F.floor(F.col("model") / MODELS_AT_ONCE)).groupBy("model").applyInArrow(merge, row), "averaged-weights")
    last = models.orderBy("model").toArrow()
    if not len(last):
        return model
    cuts = np.cumsum([w.size for w in model.weights.values()])[:-1]
    parts = np.split(_average(last)[1].astype(np.float32), cuts)
    return AttentionModel({n: p.reshape(w.shape) for p, (n, w) in zip(parts, model.weights.items())}, model.class_of, model.log_share)


def corpus_model(packed: DataFrame, start: list[list[int]], steps: int = STEPS) -> AttentionModel:
    """A model of all packed documents that are not held out; ``start`` holds some of them for the starting weights."""
    texts = packed.where("ids IS NOT NULL").select("held", "ids", "runs")
    seen = _totals(texts, lambda stream: np.bincount(stream, minlength=END + 1), END + 1) + UNSEEN
    class_of = _classes_by_frequency(seen)
    pairs = _totals(texts, lambda stream: _class_pairs(class_of[stream]), CLASSES * PREDECESSORS)
    model = untrained_model(seen, _grouped_classes(class_of, pairs))
    return pass_over_corpus(texts, start_training(model, start, steps))


def score_documents(packed: DataFrame, model: AttentionModel) -> DataFrame:
    """Model score and unigram baseline of packed documents; held-out ones are not counted."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score([np.frombuffer(i, np.uint16) for i in ids]).tolist() for ids in batch.column("ids").to_pylist()]
            kept = batch.select([c for c in batch.schema.names if c != "ids"])
            yield kept.append_column("scores", pa.array(scores, pa.list_(pa.float64())))

    def count(table: pa.Table) -> pa.Table:
        words = _joined((_from_bytes(w, np.uint64) for w in table["words"].to_pylist()), np.uint64)
        counts = _joined((np.frombuffer(c, np.int64) for c in table["counts"].to_pylist()), np.int64)
        known, place = np.unique(words, return_inverse=True)
        totals = np.bincount(place, counts, len(known)).astype(np.int64)
        ends = np.cumsum([len(w) // 8 for w in table["words"].to_pylist()])
        distinct = [np.count_nonzero(totals)] + [0] * (len(table) - 1)
        return pa.table({"block": table["block"], "fragment": table["fragment"], "distinct": distinct,
                         "totals": [_by_byte(t) for t in np.split(totals[place], ends[:-1])]})

    def regroup(table: pa.Table) -> pa.Table:
        own = next(row for row in table.select(["doc_ids", "held", "n_words", "places", "scores"]).to_pylist() if row["doc_ids"] is not None)
        totals = _joined((_from_bytes(t, np.int64) for t in table.filter(table["totals"].is_valid()).sort_by("fragment")["totals"].to_pylist()), np.int64)
        found, n = totals[_from_bytes(own["places"], np.uint32)], len(own["doc_ids"])
        owners = np.repeat(np.arange(n), own["n_words"])
        return pa.table({"doc_id": own["doc_ids"], "held_out": own["held"], "n_words": own["n_words"],
                         "hits": np.bincount(owners, found > 0, n).astype(np.int64), "logs": np.bincount(owners, np.log10(found + 0.5), n), "score": own["scores"]},
                        pa.schema([("doc_id", pa.string()), ("held_out", pa.bool_()), ("n_words", pa.int64()), ("hits", pa.int64()), ("logs", pa.float64()), ("score", pa.float64())]))

    counted = staged(packed.where("words IS NOT NULL").select("block", "fragment", "words", "counts").groupBy("fragment").applyInArrow(
        count, "block long, fragment int, distinct long, totals binary"), "word-counts")
    scored = packed.where("ids IS NOT NULL").select("block", "fragment", "doc_ids", "held", "n_words", "places", "ids").mapInArrow(
        score, f"{_BLOCKS}, scores array<double>")
    each = staged(scored.unionByName(counted.drop("distinct"), allowMissingColumns=True).groupBy("block").applyInArrow(
        regroup, "doc_id string, held_out boolean, n_words long, hits long, logs double, score double"), "scored-documents")
    ends, words = each.where("NOT held_out").agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    distinct = (counted.agg(F.sum("distinct")).first()[0] or 0) + (ends > 0)
    total = words + ends
    n_tokens = F.col("n_words") + 1
    return each.select(
        "doc_id", "held_out", n_tokens.alias("n_tokens"),
        (F.col("hits") + int(ends > 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 0.5)) - n_tokens * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"), "score")


def document_scores(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Scores of all documents, learned from those outside the held-out fifth."""
    ship_package(spark)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = documents(spark, data_dir).select("doc_id", "text", held.alias("held_out"))
    chosen = docs.where("NOT held_out").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(START_DOCUMENTS)
    start = docs.where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text").toPandas()["text"]
    packed = pack_documents(docs, vocabulary)
    scores = score_documents(packed, corpus_model(packed, [subwords(vocabulary).encode_ordinary(t) for t in start]))
    return scores.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
