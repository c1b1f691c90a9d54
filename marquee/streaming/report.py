"""Keep the contrarian report current while ratings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee.plans import contrarian as con
from marquee.sources.rating_table import merge_into_growing_table
from marquee.streaming.runner import start


def start_incremental_report(
    stream: DataFrame,
    titles: DataFrame,
    out_dir: str,
    checkpoint: str,
    min_ratings: int = con.DEFAULT_R,
    n_movies: int = con.DEFAULT_M,
    n_users: int = con.DEFAULT_U,
    once: bool = False,
) -> StreamingQuery:
    """Refresh ``<out_dir>/report`` and ``<out_dir>/top_movies`` with every micro-batch.

    As for :func:`marquee.streaming.top_movies.start_top_movies`, a batch is
    merged into a stored table of current ratings.  The report is computed from
    that table, which needs no further reduction, and from the top movies just
    written.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        current = merge_into_growing_table(batch.sparkSession, f"{out_dir}/ratings", batch)
        con.top_movies(current, titles, min_ratings, n_movies).write.mode("overwrite").parquet(f"{out_dir}/top_movies")
        top = batch.sparkSession.read.parquet(f"{out_dir}/top_movies")
        contrarians = con.contrarian_users(con.cohort(current, top), n_users)
        report = con.favourites_of(current, titles, contrarians).select(*con.REPORT_COLUMNS)
        report.write.mode("overwrite").parquet(f"{out_dir}/report")

    return start(stream.writeStream.foreachBatch(refresh), checkpoint, once)
