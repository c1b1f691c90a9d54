"""Streaming jobs over the stream of loaded ratings."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.current import RATING_COLUMNS
from marquee.streaming.runner import overwrite_each_batch, start


def start_movie_stats(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = False) -> list[StreamingQuery]:
    """Per-movie row counts, star sums and distinct raters, kept in the state store.

    Two queries share the source: one sums every arriving row per movie, the
    other first drops repeated (movie, user) pairs (the state store
    remembers pairs already seen) and counts the rest per movie.  Both emit
    their complete per-movie table each batch.
    """
    totals = stream.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("stars")
    )
    raters = (
        stream.select("movie_id", "user_id")
        .dropDuplicates(["movie_id", "user_id"])
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    q1 = start(
        totals.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(f"{out_dir}/totals")),
        f"{checkpoint}/totals",
        once,
    )
    q2 = start(
        raters.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(f"{out_dir}/raters")),
        f"{checkpoint}/raters",
        once,
    )
    return [q1, q2]


def read_movie_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    totals = spark.read.parquet(f"{out_dir}/totals")
    raters = spark.read.parquet(f"{out_dir}/raters")
    return totals.join(raters, "movie_id").select(
        "movie_id",
        "n_rows",
        "n_users",
        (F.col("stars") / F.col("n_rows")).cast("double").alias("avg_rating"),
    )


def _not_yet_stored(batch: DataFrame, out_dir: str) -> DataFrame:
    """The distinct rows of a batch that ``out_dir`` does not hold yet, nulls equal to nulls."""
    spark = batch.sparkSession
    fresh = batch.withColumn("stored", F.lit(False))
    try:
        stored = spark.read.schema(batch.schema).parquet(out_dir)
    except AnalysisException:
        stored = None  # No batch has written yet.
    if stored is not None:
        # Equal rows have equal load times, so files of other times need no reading.
        begin, end = batch.agg(F.min(F.unix_micros("loaded_at")), F.max(F.unix_micros("loaded_at"))).first()
        same_time = F.col("loaded_at").between(F.timestamp_micros(F.lit(begin).cast("long")), F.timestamp_micros(F.lit(end).cast("long")))
        fresh = fresh.union(stored.where(F.col("loaded_at").isNull() | same_time).withColumn("stored", F.lit(True)))
    return fresh.groupBy(*batch.columns).agg(F.max("stored").alias("stored")).where("NOT stored").drop("stored")


def start_dedupe(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Append each distinct row once; the output itself tells which rows have already passed.

    Each batch is compared with the stored rows of its own load times, so
    nothing is held in memory between batches.  A batch replayed after a stop
    finds the rows it had stored and appends only the missing ones.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        # Parquet keeps bounds of timestamps, by which files are skipped, in this form only.
        batch.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        _not_yet_stored(batch, out_dir).write.mode("append").parquet(out_dir)

    return start(stream.select(*RATING_COLUMNS).writeStream.foreachBatch(append), checkpoint, once)


def start_daily_counts(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Per rating date: rows and star sums, late rows updating their own day."""
    daily = (
        stream.where(F.col("rating_date").isNotNull())
        .groupBy("rating_date")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("stars"))
    )
    return start(
        daily.writeStream.outputMode("complete").foreachBatch(overwrite_each_batch(out_dir)),
        checkpoint,
        once,
    )


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    daily = spark.read.parquet(out_dir)
    return daily.select(
        "rating_date", "n_rows", (F.col("stars") / F.col("n_rows")).cast("double").alias("avg_rating")
    )


def start_late_windows(
    stream: DataFrame, out_dir: str, checkpoint: str, lateness: str = "28 days", once: bool = False
) -> StreamingQuery:
    """Weekly counts by rating date, each week emitted once the watermark passes it.

    The watermark trails the newest rating date seen by ``lateness``; rows
    dated before it are dropped, and a week is final once the watermark has
    passed its end.  As in any Spark stream, a micro-batch judges lateness
    against the watermark of earlier batches, so the cut takes effect a
    batch or two after the newest date moves.
    """
    events = stream.where(F.col("rating_date").isNotNull()).withColumn(
        "event_time", F.to_timestamp("rating_date")
    )
    weekly = (
        events.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "7 days"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("rating").alias("stars"))
        .select(
            F.to_date(F.col("window.start")).alias("week_start"),
            F.to_date(F.col("window.end")).alias("week_end"),
            "n_rows",
            (F.col("stars") / F.col("n_rows")).cast("double").alias("avg_rating"),
        )
    )
    return start(
        weekly.writeStream.outputMode("append").format("parquet").option("path", out_dir),
        checkpoint,
        once,
    )
