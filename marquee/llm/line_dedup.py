"""Delete passages that a document shares with an earlier one, line by line.

Every line is hashed, and so is every shortest run of neighbouring lines that
reaches ``MIN_WORDS`` words.  Each document is paired with the first document that
holds one of its runs, so a run in many documents gives one pair for each of them,
and every line of a repeated passage lies in a run that some partner holds.
Short common lines make no pairs.  The lines of each pair are aligned with a
patience diff, passages that were moved or repeated are looked for in what is
left, and common runs of ``MIN_WORDS`` words or more are deleted from the later
document.  The first document to hold a passage always keeps it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.staging import document_key, documents, same_document, small_side, staged, word_count
from marquee.llm.words import sequence_hashes
from marquee.session import ship_package

# Shortest run of shared lines that counts as a repeated passage.
MIN_WORDS = 30


def aligned_runs(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Common runs ``(start in a, start in b, length)`` of two line lists, in order.

    Equal lines at both ends match first.  Between them, lines that occur once
    on either side are matched along their longest rising sequence, and every
    match is extended over the equal lines around it.
    """
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    in_a, in_b = Counter(a[head:len(a) - tail]), Counter(b[head:len(b) - tail])
    place = {line: i for i, line in enumerate(a[head:len(a) - tail], head) if in_a[line] == 1}
    once = [(place[line], j) for j, line in enumerate(b[head:len(b) - tail], head) if in_b[line] == 1 and line in place]
    ends, last, before = [], [], [-1] * len(once)
    for k, (i, _) in enumerate(once):
        at = bisect_left(ends, i)
        before[k] = last[at - 1] if at else -1
        ends[at:at + 1], last[at:at + 1] = [i], [k]
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(once[k])
        k = before[k]
    runs = [(0, 0, head)] if head else []
    end_a, end_b = head, head
    for i, j in reversed(chain):
        if i < end_a or j < end_b:
            continue
        first, length = 0, 1
        while i - first > end_a and j - first > end_b and a[i - first - 1] == b[j - first - 1]:
            first += 1
        while i + length < len(a) - tail and j + length < len(b) - tail and a[i + length] == b[j + length]:
            length += 1
        runs.append((i - first, j - first, first + length))
        end_a, end_b = i + length, j + length
    if tail:
        runs.append((len(a) - tail, len(b) - tail, tail))
    return runs


def longest_runs(a: list[int], b: list[int]) -> list[int]:
    """For each line of ``b``, how many lines that end with it also stand together somewhere in ``a``.

    A suffix automaton of ``a`` answers this in linear time, however often lines repeat.
    """
    follow, link, length, last = [{}], [-1], [0], 0
    for line in a:
        new, state = len(follow), last
        follow.append({}), link.append(0), length.append(length[last] + 1)
        while state >= 0 and line not in follow[state]:
            follow[state][line], state = new, link[state]
        if state >= 0:
            link[new] = old = follow[state][line]
            if length[old] != length[state] + 1:
                copy = len(follow)
                follow.append(dict(follow[old])), link.append(link[old]), length.append(length[state] + 1)
                link[old] = link[new] = copy
                while state >= 0 and follow[state].get(line) == old:
                    follow[state][line], state = copy, link[state]
        last = new
    state, n, found = 0, 0, []
    for line in b:
        while state and line not in follow[state]:
            state = link[state]
            n = length[state]
        if line in follow[state]:
            state, n = follow[state][line], n + 1
        found.append(n)
    return found


def repeated_lines(earlier: list[int], later: list[int], words: list[int], min_words: int = MIN_WORDS) -> list[int]:
    """Numbers of the later document's lines that lie in long enough common runs.

    The alignment finds what both documents have in the same order.  If it leaves
    shared lines, moved and repeated passages are looked for too.
    """
    joined: list[list[int]] = []
    for i, j, length in aligned_runs(earlier, later):
        if joined and joined[-1][0] + joined[-1][2] == i and joined[-1][1] + joined[-1][2] == j:
            joined[-1][2] += length
        else:
            joined.append([i, j, length])
    found = {n for _, j, length in joined if sum(words[j:j + length]) >= min_words for n in range(j, j + length)}
    known = set(earlier)
    if any(line in known and n not in found for n, line in enumerate(later)):
        upto = [0, *accumulate(words)]
        covered = len(later)
        for end, length in reversed(list(enumerate(longest_runs(earlier, later), 1))):
            if upto[end] - upto[end - length] >= min_words:
                found.update(range(end - length, min(end, covered)))
                covered = min(covered, end - length)
    return sorted(found)


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def shortest_runs(lines: np.ndarray, words: np.ndarray, bounds: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of ``min_words`` words that begin or end at each line, as ``(document, hash)``.

    The i-th document has the lines from ``bounds[i]`` up to ``bounds[i + 1]``.
    A line of a longer passage lies in a run that begins there, in one that ends
    there, or in the one at the start of the passage.
    """
    upto = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    at = np.flatnonzero(words)
    document = np.searchsorted(bounds, at, "right") - 1
    stop = np.searchsorted(upto, upto[at] + min_words)
    start = np.searchsorted(upto, upto[at + 1] - min_words, "right") - 1
    ahead, back = stop <= bounds[document + 1], start >= bounds[document]
    begin, end = np.concatenate([at[ahead], start[back]]), np.concatenate([stop[ahead], at[back] + 1])
    found = np.unique(np.stack([np.concatenate([document[ahead], document[back]]).astype(np.int64),
                                sequence_hashes(lines.astype(np.uint64), begin, end).view(np.int64)]), axis=1)
    return found[0], found[1]


def passages_to_delete(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Key and ``deleted`` line numbers of documents that repeat an earlier one.

    Documents are ordered by id, a null id last, then by text.
    """
    order = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")
    lines = F.transform(_lines(F.col("text")), lambda line: F.struct(
        F.xxhash64(F.trim(line)).alias("line"), word_count(line).cast("int").alias("words")))
    hashed = staged(docs.select(*document_key(), lines.alias("lines")).where("lines IS NOT NULL").dropDuplicates(
        ["doc_id", "text_key"]).select(order.alias("doc"), "lines"), "line-hashes")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("lines")
            inside, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            document, run = shortest_runs(inside.field("line").to_numpy(zero_copy_only=False), inside.field("words").to_numpy(zero_copy_only=False),
                                          np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), min_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(document)), pa.array(run)], ["doc", "run"])

    each = hashed.mapInArrow(runs, f"doc {hashed.schema['doc'].dataType.simpleString()}, run long")
    first = each.groupBy("run").agg(F.min("doc").alias("earlier"), F.max("doc").alias("latest")).where("earlier <> latest")
    pairs = each.join(first.select("run", "earlier"), "run").where("doc <> earlier").select("doc", "earlier").distinct()
    both = pairs.select("doc", "earlier").join(hashed, "doc").select("doc", "earlier", "lines").join(
        hashed.select(F.col("doc").alias("earlier"), F.col("lines.line").alias("before")), "earlier")

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            deleted = [repeated_lines(list(a), list(b), list(w), min_words) for a, b, w in zip(batch["before"], batch["line"], batch["words"])]
            yield batch[["doc_id", "text_key"]].assign(deleted=deleted)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = both.select("doc.doc_id", "doc.text_key", "before", "lines.line", "lines.words").mapInPandas(
        align, f"doc_id {id_type}, text_key long, deleted array<int>")
    return staged(found.where(F.size("deleted") > 0).groupBy("doc_id", "text_key").agg(
        F.array_distinct(F.flatten(F.collect_list("deleted"))).alias("deleted")), "repeated-passages")


def _without(docs: DataFrame, deleted: DataFrame) -> DataFrame:
    """Rows as ``row`` with ``deleted`` lines and the ``left`` text."""
    rows = docs.select(F.struct("*").alias("row"), *document_key())
    kept = F.filter(_lines(F.col("row.text")), lambda line, i: ~F.array_contains("deleted", i))
    return rows.alias("d").join(small_side(deleted).alias("x"), same_document("d", "x"), "left").select("row", "deleted").withColumn(
        "left", F.when(F.col("deleted").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")))


def delete_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Documents without the passages they repeat; those with no word left are dropped.

    Documents that repeat nothing stay as they are, empty and null texts included.
    """
    rows = _without(docs, passages_to_delete(docs, min_words)).where(F.col("deleted").isNull() | (word_count(F.col("left")) > 0))
    return rows.select(*(F.col("left").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated passages, and how many lines were deleted."""
    ship_package(spark)
    docs = documents(spark, data_dir).select("doc_id", "text")
    return _without(docs, passages_to_delete(docs)).select(
        "row.doc_id", F.col("left").alias("text"), F.greatest(F.size("deleted"), F.lit(0)).cast("long").alias("n_deleted"))
