"""In-place upserts into a bucket-partitioned Parquet table.

The table is partitioned by a hash bucket of its key.  An upsert reads only
the buckets its updates touch (partition pruning), resolves old and new rows
to one row per key, stages the result under the shared checkpoint folder and
then overwrites just those buckets (dynamic partition overwrite).  Rows in
other buckets are neither read nor rewritten.  Resolution is a deterministic
choice per key, so applying the same updates twice leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import run_folder

BUCKET = "bucket"


def bucket_of(key_cols: Sequence[str], n_buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(n_buckets)).cast("int")


def write_bucketed(df: DataFrame, path: str, key_cols: Sequence[str], n_buckets: int) -> None:
    """Create (or replace) a table partitioned by key bucket."""
    bucketed = df.withColumn(BUCKET, bucket_of(key_cols, n_buckets))
    bucketed.write.mode("overwrite").partitionBy(BUCKET).parquet(path)


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop(BUCKET)


def upsert(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    key_cols: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
    n_buckets: int,
) -> list[int]:
    """Merge ``updates`` into the table at ``path``; return the buckets rewritten.

    ``resolve`` maps old and new rows (same columns, plus ``is_update``, true
    for rows of ``updates``) to exactly one row per key with the table's columns.
    """
    columns = [c for c in spark.read.parquet(path).columns if c != BUCKET]
    staged_updates = updates.select(*columns).withColumn(BUCKET, bucket_of(key_cols, n_buckets))
    # The touched buckets number at most n_buckets, a fixed bound.
    touched = sorted(r[0] for r in staged_updates.select(BUCKET).distinct().collect())
    if not touched:
        return []
    existing = spark.read.parquet(path).where(F.col(BUCKET).isin(touched))
    if not existing.where(F.col(BUCKET) != bucket_of(key_cols, n_buckets)).isEmpty():
        raise ValueError(f"the table at {path} was not written with {n_buckets} buckets of {', '.join(key_cols)}")
    pool = existing.withColumn("is_update", F.lit(False)).unionByName(
        staged_updates.withColumn("is_update", F.lit(True))
    )
    merged = resolve(pool.drop(BUCKET)).select(*columns)
    staging = run_folder(spark, "upsert")
    merged.withColumn(BUCKET, bucket_of(key_cols, n_buckets)).write.partitionBy(BUCKET).parquet(staging)
    (
        spark.read.parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
    return touched
