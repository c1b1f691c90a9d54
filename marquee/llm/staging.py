"""Intermediate tables and column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import run_folder

# Space and the controls U+0009 to U+000D; words lie between runs of them.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def staged(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write a frame once to the shared folder and read it back.

    Later steps read the stored rows instead of computing them again, and lost
    executors cost no more than their own tasks.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for a null or blank text."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")
    return F.size(words).cast("long")


def small_side(stored: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a stored table for broadcasting if it has few rows; larger ones are left to Spark.

    The rows must be narrow.  Counting a stored table reads only file footers.
    """
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def document_key() -> list[Column]:
    """Columns that tell documents apart even when ids repeat or are null."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_key")]


def same_document(left: str, right: str) -> Column:
    """Join condition on :func:`document_key` between two aliased frames."""
    return (F.col(f"{left}.text_key") == F.col(f"{right}.text_key")) & F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id"))


def salted_lookup(rows: DataFrame, table: DataFrame, key: str, spread: str, copies: int = 16) -> DataFrame:
    """Left-join a stored table with one narrow row per ``key``, without gathering the rows of a frequent key.

    A large table is repeated ``copies`` times, and the rows of each key are
    dealt over those copies by the column ``spread``.
    """
    if table.count() <= 500_000:
        return rows.join(F.broadcast(table), key, "left")
    dealt = rows.withColumn("copy", F.pmod(F.xxhash64(spread), F.lit(copies)).cast("int"))
    repeated = table.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    return dealt.join(repeated, [key, "copy"], "left").drop("copy")
