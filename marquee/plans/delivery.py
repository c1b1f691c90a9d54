"""Deliveries: merging parsed rating files and catalogue re-deliveries into the tables.

The merge rules are plans over DataFrames; :func:`apply_rating_delivery` and
:func:`apply_title_delivery` apply them to stored tables in place (see
:mod:`marquee.sources.rating_table` and :mod:`marquee.operators.upsert`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.current import RATING_COLUMNS, current_ratings
from marquee.operators.upsert import upsert, write_bucketed
from marquee.plans import contrarian as con
from marquee.sources import rating_files as rf
from marquee.sources import titles as tl
from marquee.sources import writers
from marquee.sources.rating_table import merge_into_rating_table

TITLE_BUCKETS = 8


def merge_rating_delivery(history: DataFrame, lines: DataFrame, files: DataFrame) -> DataFrame:
    """History and delivery pooled, one current row per (user_id, movie_id).

    Delivery rows take their file's arrival as ``loaded_at``.
    """
    delivered = rf.delivery_ratings(lines, files)
    pooled = history.select(*RATING_COLUMNS).unionByName(delivered.select(*RATING_COLUMNS))
    return current_ratings(pooled)


def _resolve_titles(pool: DataFrame) -> DataFrame:
    """Per movie id, a delivered row wins over the stored one."""
    best = F.max(F.struct("is_update", "release_year", "title")).alias("row")
    return pool.groupBy("movie_id").agg(best).select(
        "movie_id", F.col("row.release_year").alias("release_year"), F.col("row.title").alias("title")
    )


def merge_title_delivery(catalogue: DataFrame, title_lines: DataFrame) -> DataFrame:
    """The catalogue with the parsed re-delivery applied: replacements and new ids."""
    delivered = tl.title_catalogue(title_lines)
    pool = con.catalogue(catalogue).withColumn("is_update", F.lit(False)).unionByName(
        delivered.withColumn("is_update", F.lit(True))
    )
    return _resolve_titles(pool)


def catalogue_changes(catalogue: DataFrame, title_lines: DataFrame) -> DataFrame:
    """Delivered ids that are new, or whose title or year changed, with old and new values."""
    new = tl.title_catalogue(title_lines)
    old = con.catalogue(catalogue).select(
        "movie_id", F.col("release_year").alias("old_year"), F.col("title").alias("old_title")
    )
    joined = new.join(old, "movie_id", "left")
    added = F.col("old_title").isNull()
    title_changed = F.col("title") != F.col("old_title")
    year_changed = ~F.col("release_year").eqNullSafe(F.col("old_year"))
    change = (
        F.when(added, F.lit("added"))
        .when(title_changed & year_changed, F.lit("both"))
        .when(title_changed, F.lit("title"))
        .when(year_changed, F.lit("year"))
    )
    return joined.select(
        "movie_id",
        change.alias("change"),
        "old_year",
        F.col("release_year").alias("new_year"),
        "old_title",
        F.col("title").alias("new_title"),
    ).where(F.col("change").isNotNull())


def contrarian_report_from_files(
    lines: DataFrame,
    title_lines: DataFrame,
    min_ratings: int = con.DEFAULT_R,
    n_movies: int = con.DEFAULT_M,
    n_users: int = con.DEFAULT_U,
) -> DataFrame:
    """The whole job from raw inputs: consolidate, parse the catalogue, report."""
    parsed = rf.consolidated_ratings(lines).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    catalogue = tl.title_catalogue(title_lines)
    return con.contrarian_report(parsed, catalogue, min_ratings, n_movies, n_users)


def apply_rating_delivery(spark: SparkSession, table_path: str, lines: DataFrame, files: DataFrame) -> list[str]:
    """Merge a delivery into the stored rating table in place; return the shelves that were rewritten."""
    return merge_into_rating_table(spark, table_path, rf.delivery_ratings(lines, files))


def create_title_table(titles: DataFrame, path: str, n_buckets: int = TITLE_BUCKETS) -> None:
    """Store a catalogue in a new table that deliveries can update."""
    write_bucketed(con.catalogue(titles), path, ["movie_id"], n_buckets)


def apply_title_delivery(
    spark: SparkSession, catalogue_path: str, title_lines: DataFrame, n_buckets: int = TITLE_BUCKETS
) -> list[int]:
    """Upsert a parsed catalogue re-delivery into a bucketed catalogue table in place."""
    delivered = tl.title_catalogue(title_lines)
    return upsert(spark, catalogue_path, delivered, ["movie_id"], _resolve_titles, n_buckets)


# ---------------------------------------------------------------------------
# Reference SQL for the tests.

MERGE_RATING_DELIVERY_SQL = (
    "WITH "
    + rf.RATING_LINES_CLASSIFIED_SQL
    + """,
pooled AS (
  SELECT user_id, movie_id, rating, rating_date, loaded_at FROM movie_ratings
  UNION ALL
  SELECT c.user_id, c.movie_id, c.rating, c.rating_date, d.arrived_at AS loaded_at
  FROM classified_lines c JOIN delivery_files d ON c.file_path = d.file_path
  WHERE c.is_data AND c.reason IS NULL)
SELECT user_id, movie_id, rating, rating_date, loaded_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, movie_id
                               ORDER BY rating_date DESC NULLS LAST, loaded_at DESC, rating DESC) AS rn
  FROM pooled) x
WHERE rn = 1"""
)

MERGE_TITLE_DELIVERY_SQL = (
    "WITH "
    + tl.TITLE_LINES_PARSED_SQL
    + """
SELECT movie_id, release_year, title FROM title_catalogue
UNION ALL
SELECT movie_id, release_year, title FROM movie_titles
WHERE movie_id NOT IN (SELECT movie_id FROM title_catalogue)"""
)

CATALOGUE_CHANGES_SQL = (
    "WITH "
    + tl.TITLE_LINES_PARSED_SQL
    + """
SELECT n.movie_id,
       CASE WHEN o.movie_id IS NULL THEN 'added'
            WHEN n.title <> o.title AND n.release_year IS DISTINCT FROM o.release_year THEN 'both'
            WHEN n.title <> o.title THEN 'title'
            ELSE 'year' END AS change,
       o.release_year AS old_year, n.release_year AS new_year, o.title AS old_title, n.title AS new_title
FROM title_catalogue n LEFT JOIN movie_titles o ON n.movie_id = o.movie_id
WHERE o.movie_id IS NULL OR n.title <> o.title OR n.release_year IS DISTINCT FROM o.release_year"""
)

CONTRARIAN_REPORT_FROM_FILES_SQL = (
    "WITH "
    + rf.RATING_LINES_CLASSIFIED_SQL
    + ","
    + tl.TITLE_LINES_PARSED_SQL
    + """,
movie_ratings AS (
  SELECT user_id, movie_id, rating, rating_date, CAST(NULL AS TIMESTAMP) AS loaded_at
  FROM classified_lines WHERE is_data AND reason IS NULL),
movie_titles AS (SELECT movie_id, release_year, title FROM title_catalogue),"""
    + con.CURRENT_RATINGS_SQL
    + ","
    + con.contrarian_ctes()
    + "\nSELECT user_id, title, release_year, rating_date FROM favourites"
)


def run_report_job(
    lines: DataFrame,
    files: DataFrame,
    title_lines: DataFrame,
    out_dir: str,
    min_ratings: int = con.DEFAULT_R,
    n_movies: int = con.DEFAULT_M,
    n_users: int = con.DEFAULT_U,
) -> dict[str, int]:
    """The whole job with its outputs, from raw rating files and raw catalogue lines.

    Writes under ``out_dir``: ``ratings`` and ``rating_rejects`` (replacing
    earlier output), ``titles`` and ``title_rejects``, then ``report`` as
    headerless CSV (failing if a report is already there).  The report is
    computed from the written ratings and catalogue, so the raw input is
    parsed once.  Returns the counts of input files, ratings, rejects and
    report rows.
    """
    spark = lines.sparkSession
    con.check_positive(min_ratings=min_ratings, n_movies=n_movies, n_users=n_users)
    consolidated = rf.consolidate_delivery(
        lines, files, f"{out_dir}/ratings", f"{out_dir}/rating_rejects"
    )
    tl.write_catalogue(title_lines, f"{out_dir}/titles", f"{out_dir}/title_rejects")
    parsed = spark.read.parquet(consolidated.ratings_path).withColumn(
        "loaded_at", F.lit(None).cast("timestamp")
    )
    catalogue = spark.read.parquet(f"{out_dir}/titles")
    report = con.contrarian_report(parsed, catalogue, min_ratings, n_movies, n_users)
    writers.write_report_csv(report, f"{out_dir}/report", single_file=True)
    return {
        "input_files": consolidated.n_input_files,
        "ratings": consolidated.n_ratings,
        "rating_rejects": consolidated.n_rejects,
        "title_rejects": spark.read.parquet(f"{out_dir}/title_rejects").count(),
        "report_rows": spark.read.csv(f"{out_dir}/report").count(),
    }
