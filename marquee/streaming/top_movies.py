"""Keep the best-rated movies current while ratings stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee.plans import contrarian as con
from marquee.sources.rating_table import merge_into_growing_table
from marquee.streaming.runner import start


def start_top_movies(
    stream: DataFrame,
    titles: DataFrame,
    out_dir: str,
    checkpoint: str,
    min_ratings: int = con.DEFAULT_R,
    n_movies: int = con.DEFAULT_M,
    once: bool = False,
) -> StreamingQuery:
    """Refresh ``<out_dir>/top_movies`` with every micro-batch.

    Each batch is merged into a stored table of current ratings, of which it
    rewrites only the shelves it touches.  A late re-rating so replaces an
    earlier one whatever the order of arrival, and a replayed batch changes
    nothing.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        current = merge_into_growing_table(batch.sparkSession, f"{out_dir}/ratings", batch)
        con.top_movies(current, titles, min_ratings, n_movies).write.mode("overwrite").parquet(f"{out_dir}/top_movies")

    return start(stream.writeStream.foreachBatch(refresh), checkpoint, once)
