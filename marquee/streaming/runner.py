"""Starting streaming queries and reading their outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee import schemas


def rating_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Loaded ratings arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(schemas.MOVIE_RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def rating_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of rating files arriving in ``folder``; every landed file holds whole rating files."""
    reader = spark.readStream.schema(schemas.RATING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start(writer: DataStreamWriter, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Start a query that processes what has arrived and then stops.

    ``once`` processes a single micro-batch, which is how a scheduled job
    that is stopped between runs behaves; otherwise every available file is
    processed (in several micro-batches when the source limits their size).
    """
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(once=True) if once else writer.trigger(availableNow=True)
    return writer.start()


def finish(*queries: StreamingQuery) -> None:
    """Wait for queries started by :func:`start` and surface any failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def overwrite_each_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A batch sink that replaces ``path`` with the batch's full result table.

    Used with complete output mode, where each batch carries the whole
    (small, bounded) result; replaying a batch rewrites the same content.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def batch_folder_sink(path: str, transform: Callable[[DataFrame], dict[str, DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A batch sink writing each output of ``transform`` to ``<path>/<name>/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    The batch is persisted while its outputs are written, so its source files
    are read once however often the outputs use it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, df in transform(batch).items():
                df.write.mode("overwrite").parquet(f"{path}/{name}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return write


def read_batch_folders(spark: SparkSession, path: str, schema) -> DataFrame:
    """Union of every batch folder written by :func:`batch_folder_sink`, without the batch id."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        # No batch has written yet.
        return spark.createDataFrame([], schema)
    return df.select(*schema.fieldNames())
