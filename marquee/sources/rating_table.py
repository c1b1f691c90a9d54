"""The stored table of current ratings, laid out by movie.

Ratings lie on shelves of about equal size, each a partition with one file.  A
movie with many ratings has shelves of its own, split by user; smaller movies
share shelves, a movie always staying on one.  A delivery reads and rewrites
only the shelves that its ratings belong on, so a large movie's delivery leaves
all other movies alone, and a few new ratings of it most of its own shelves too.

The names of the shelves say how ratings are dealt, so old and new rows always
agree on their place.  Movies keep their place as they grow.  A table that is fed
without end is laid out anew before a shelf becomes too large
(:func:`merge_into_growing_table`).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.current import RATING_COLUMNS, current_ratings
from marquee.schemas import MOVIE_RATINGS
from marquee.session import run_folder, stored

# Ratings that a shelf is meant to hold: some 50 MB, and 400 MB while a task sorts them.
SHELF_ROWS = 5_000_000
SHELF = "shelf"


@dataclass
class Layout:
    """How ratings are dealt: the number of shared shelves, and of each large movie's own."""

    shared: int
    own: dict[int, int]

    def place(self, ratings: DataFrame) -> DataFrame:
        """Add each rating's shelf.  Large movies are few: each fills a shelf at least."""
        large = ratings.sparkSession.createDataFrame(list(self.own.items()), "movie_id int, shelves int")
        joined = ratings.join(F.broadcast(large), "movie_id", "left")
        own = F.format_string("movie_%d_%d_%d", "movie_id", "shelves", F.pmod(F.xxhash64("user_id"), F.coalesce("shelves", F.lit(1))))
        shared = F.format_string("shared_%d_%d", F.lit(self.shared), F.pmod(F.xxhash64("movie_id"), F.lit(self.shared)))
        return joined.select(*RATING_COLUMNS, F.when(F.col("shelves").isNotNull(), own).otherwise(shared).alias(SHELF))


def _folders(spark: SparkSession, path: str, holding: str = "") -> list[str]:
    """Names of the folders in ``path`` that have an entry ``holding``; none if there is no such path."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/{holding}")
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(root) or []
    return [(s.getPath().getParent() if holding else s.getPath()).getName() for s in found if holding or s.isDirectory()]


def _stored_layout(spark: SparkSession, path: str) -> Layout:
    """The layout of a table, from the names of its shelves."""
    names = [name.removeprefix(f"{SHELF}=").split("_") for name in _folders(spark, path)]
    shared = {int(n[1]) for n in names if n[0] == "shared"}
    if len(shared) > 1:
        raise ValueError(f"the table at {path} mixes layouts of {sorted(shared)} shared shelves")
    return Layout(shared.pop() if shared else 1, {int(n[1]): int(n[2]) for n in names if n[0] == "movie"})


def _write(placed: DataFrame, path: str) -> None:
    """Write one file per shelf, replacing these shelves and no others."""
    placed.repartition(SHELF).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(SHELF).parquet(path)


def create_rating_table(ratings: DataFrame, path: str, shelf_rows: int = SHELF_ROWS) -> None:
    """Store the current ratings of a history in a new table at ``path``."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    small = counts.agg(F.sum(F.when(F.col("n") < shelf_rows, F.col("n")))).first()[0] or 0
    large = counts.where(F.col("n") >= shelf_rows).select("movie_id", F.ceil(F.col("n") / shelf_rows)).collect()
    layout = Layout(-(-small // shelf_rows) or 1, {movie: int(shelves) for movie, shelves in large})
    layout.place(current_ratings(ratings)).repartition(SHELF).write.partitionBy(SHELF).parquet(path)


def read_rating_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MOVIE_RATINGS).parquet(path).select(*RATING_COLUMNS)


def merge_into_rating_table(spark: SparkSession, path: str, ratings: DataFrame) -> list[str]:
    """Merge new ratings into the table in place; return the shelves that were rewritten.

    Of each user and movie the current rating stays, so merging the same rows
    again, or in another order, gives the same table.  The driver sees the
    names of shelves, never a rating.
    """
    arrived = run_folder(spark, "arrived-ratings")
    layout = _stored_layout(spark, path)
    layout.place(ratings.where("user_id IS NOT NULL AND movie_id IS NOT NULL")).write.parquet(arrived)
    new = spark.read.parquet(arrived)
    touched = sorted(r[0] for r in new.select(SHELF).distinct().collect())
    if touched:
        held = spark.read.parquet(path).where(F.col(SHELF).isin(touched))
        pool = held.select(*RATING_COLUMNS).unionByName(new.select(*RATING_COLUMNS))
        _write(layout.place(current_ratings(pool)), path)
    return touched


def merge_into_growing_table(spark: SparkSession, root: str, ratings: DataFrame, shelf_rows: int = SHELF_ROWS) -> DataFrame:
    """Merge new ratings into the table under ``root``, starting it if need be; return all current ratings.

    One task sorts and writes a shelf.  When the new ratings could fill a shelf with
    more than twice the rows it should hold, all ratings move to a new table beside
    the old one instead, with as many shelves as they need by then.  A table counts
    once it is complete, so a run that was cut off does no harm.
    """
    tables = sorted(_folders(spark, root, "_SUCCESS"))
    new_table = f"{root}/{len(tables) + 1:06d}-{uuid.uuid4().hex}"
    arrived = stored(ratings.select(*RATING_COLUMNS), "growing-ratings")
    if not tables:
        create_rating_table(arrived, new_table, shelf_rows)
        return read_rating_table(spark, new_table)
    table = f"{root}/{tables[-1]}"
    counts = _stored_layout(spark, table).place(arrived).groupBy(SHELF).count()
    if _folders(spark, table):
        held = spark.read.schema(f"user_id long, {SHELF} string").parquet(table)
        counts = counts.unionByName(held.groupBy(SHELF).count())
    fullest = counts.groupBy(SHELF).agg(F.sum("count").alias("n")).agg(F.max("n")).first()[0] or 0
    if fullest > 2 * shelf_rows:
        create_rating_table(read_rating_table(spark, table).unionByName(arrived), new_table, shelf_rows)
        return read_rating_table(spark, new_table)
    merge_into_rating_table(spark, table, arrived)
    return read_rating_table(spark, table)
