"""Streaming ingestion of rating files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.sources import rating_files as rf
from marquee.streaming.runner import batch_folder_sink, read_batch_folders, start

INGESTED = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rating_date", T.DateType()),
    ]
)
REJECTS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _parse(batch: DataFrame) -> dict[str, DataFrame]:
    return {"ratings": rf.accepted_lines(batch), "rejects": rf.rejected_lines(batch)}


def start_file_ingest(lines: DataFrame, out_dir: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Parse each micro-batch of landed rating files with the batch consolidation rules.

    A landed file always holds whole rating files, so every rating file is
    parsed within one micro-batch.  Accepted lines and rejects go to
    batch-indexed folders; a replayed batch rewrites its own folders, so a
    restart neither loses nor repeats a file.
    """
    return start(lines.writeStream.foreachBatch(batch_folder_sink(out_dir, _parse)), checkpoint, once)


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batch_folders(spark, f"{out_dir}/ratings", INGESTED)


def ingest_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batch_folders(spark, f"{out_dir}/rejects", REJECTS)
