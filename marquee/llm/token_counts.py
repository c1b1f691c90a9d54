"""Write documents as flat token files, and count the tokens of every document in such files.

A flat file holds token ids of fixed width, and after each document one
end-of-document id; there is no index.  Files are cut into blocks that are
searched side by side, each with one vectorised comparison.  A running scan
over one small row for each block of a file then carries the last separator
before each block into it, which joins documents that span blocks.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.staging import staged

BLOCK_TOKENS = 4 << 20
# How texts are cut before byte pairs are merged: the published GPT-2 rule.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a local path or a URI such as ``hdfs://`` or ``s3://``."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file.read().splitlines())}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, separator: int) -> DataFrame:
    """Write the token ids of all texts, 16 bits each, with ``separator`` after every document.

    Each task writes one file, moved into the folder when it is complete, so a
    task that is run again replaces its own file only.  Null texts count as
    empty.  Returns which document went where: ``file, document, doc_id``.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _encoding(vocabulary).encode_ordinary
        context = TaskContext.get()
        name, written = f"part-{context.partitionId():06d}.bin", 0
        store, inner = open_store(folder)
        store.create_dir(f"{inner}.unfinished", recursive=True)
        store.create_dir(inner, recursive=True)
        attempt = f"{inner}.unfinished/{name}.{context.taskAttemptId()}"
        with store.open_output_stream(attempt) as file:
            for batch in batches:
                for text in batch["text"]:
                    file.write(np.array([*encode(text), separator], dtype="<u2").tobytes())
                yield pd.DataFrame({"file": name, "document": np.arange(len(batch)) + written, "doc_id": batch["doc_id"]})
                written += len(batch)
        store.move(attempt, f"{inner}/{name}")

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return staged(rows.mapInPandas(write, f"file string, document long, doc_id {id_type}"), "token-documents")


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path, document, first_token, n_tokens, ended`` for every document of a folder's files.

    Documents are numbered from 0 in each file.  An empty document has 0
    tokens; tokens after the last separator are one more, with ``ended`` false.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where(F.col("length") >= width)
    blocks = files.select("path", F.floor(F.col("length") / width).alias("total"), F.explode(
        F.sequence(F.lit(0).cast("long"), F.floor(F.col("length") / width) - 1, F.lit(block_tokens).cast("long"))).alias("start"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, total, start in batch.itertuples(index=False):
                store, inner = open_store(path)
                with store.open_input_file(inner) as file:
                    file.seek(start * width)
                    ids = np.frombuffer(file.read(min(block_tokens, total - start) * width), dtype)
                ends = np.flatnonzero(ids == separator) + start
                open_end = start + len(ids) == total and ids[-1] != separator
                yield pd.DataFrame({"path": [path], "start": [start], "ends": [np.append(ends, total) if open_end else ends], "open_end": [open_end]})

    spread = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "path", "start")
    found = staged(spread.mapInPandas(search, "path string, start long, ends array<long>, open_end boolean").where(F.size("ends") > 0), "token-ends")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select("path", "start", F.element_at("ends", -1).alias("last"), F.size("ends").alias("n")).select(
        "path", "start", F.coalesce(F.last("last").over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"))
    stitched = found.join(scanned, ["path", "start"])
    begins = F.concat(F.array("before"), F.slice("ends", 1, F.size("ends") - 1))
    each = stitched.select("path", "documents", "open_end", F.size("ends").alias("n"), F.posexplode(F.arrays_zip(begins.alias("a"), F.col("ends").alias("b"))))
    return each.select("path", (F.col("documents") + F.col("pos")).alias("document"), (F.col("col.a") + 1).alias("first_token"),
                       (F.col("col.b") - F.col("col.a") - 1).alias("n_tokens"), (~F.col("open_end") | (F.col("pos") < F.col("n") - 1)).alias("ended"))
