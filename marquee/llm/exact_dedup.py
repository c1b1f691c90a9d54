"""Find documents whose texts are equal but for white space.

Two passes over compact rows of hashes.  The first sets a bit for every hash
position that two or more rows share; together these bits form a Bloom filter
of the hashes that may repeat.  The second pass tests each row: rows whose bits
are not all set have no equal and pass straight through, and only the others
are shuffled and compared by their full SHA-256.  A wrongly set bit sends a row
through the comparison and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.staging import WHITE_SPACE, documents, staged

BITS_PER_ROW = 16
N_HASHES = 2
# Largest bit array of one hash, 64 MB; this bounds what is broadcast.  Beyond
# some 30 million rows the filter passes more rows on to the comparison.
MAX_BITS = 1 << 29


def _position(i: int, n_bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(i), "digest"), F.lit(n_bits)) + 1


def _is_set(bitmap: Column, position: Column) -> Column:
    """Whether a bitmap has the bit of a position; a missing bitmap has none."""
    bit = F.bitmap_bit_position(position)
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def repeated_hash_filter(rows: DataFrame, n_bits: int, n_hashes: int = N_HASHES) -> DataFrame:
    """Bitmaps ``(hash_no, bucket, bitmap)`` of the positions that several digests fall on."""
    positions = F.array(*(F.struct(F.lit(i).alias("hash_no"), _position(i, n_bits).alias("position"))
                          for i in range(n_hashes)))
    return (
        rows.select(F.inline(positions))
        .groupBy("hash_no", "position").count().where("count > 1")
        .groupBy("hash_no", F.bitmap_bucket_number("position").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("position")).alias("bitmap"))
    )


def mark_possible_repeats(rows: DataFrame, filters: DataFrame, n_bits: int, n_hashes: int = N_HASHES) -> DataFrame:
    """Add ``maybe_repeated``: false only for digests that occur once."""
    maybe = F.lit(True)
    for i in range(n_hashes):
        one = filters.where(F.col("hash_no") == i).select(F.col("bucket").alias(f"b{i}"), F.col("bitmap").alias(f"m{i}"))
        rows = rows.join(F.broadcast(one), F.bitmap_bucket_number(_position(i, n_bits)) == F.col(f"b{i}"), "left")
        maybe = maybe & _is_set(F.col(f"m{i}"), _position(i, n_bits))
    return rows.withColumn("maybe_repeated", maybe)


def equal_texts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    White space is deleted before comparing, and a null text counts as empty.
    Of equal texts the longest original stays, then the smallest id; a null id
    comes last, and of fully repeated rows one stays.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select("doc_id", F.length(text).alias("length"),
                    F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("digest"),
                    F.monotonically_increasing_id().alias("row")),
        "exact-dedup-digests")
    n_bits = 1 << 15
    while n_bits < min(rows.count() * BITS_PER_ROW, MAX_BITS):
        n_bits *= 2
    filters = staged(repeated_hash_filter(rows, n_bits), "exact-dedup-filter")
    marked = mark_possible_repeats(rows, filters, n_bits)

    first = F.min(F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "row"))
    suspects = marked.where("maybe_repeated").select("doc_id", "digest", "row")
    groups = marked.where("maybe_repeated").groupBy("digest").agg(F.count("*").alias("group_size"), first.alias("first"))
    compared = suspects.join(groups, "digest").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), F.col("digest").alias("text_sha256"))
    alone = marked.where("NOT maybe_repeated").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"))
    return alone.unionByName(compared)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents."""
    return equal_texts(documents(spark, data_dir))
