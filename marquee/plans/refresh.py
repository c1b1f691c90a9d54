"""The daily run: merge a delivery into the stored tables and renew the contrarian report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import check_positive
from marquee.operators.upsert import read_bucketed
from marquee.plans import contrarian as con
from marquee.plans import delivery as dlv
from marquee.sources import rating_files as rf
from marquee.sources import titles as tl
from marquee.sources import writers
from marquee.sources.rating_table import read_rating_table

_DETAILS = ["title", "release_year", "rating_date"]


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Users of two reports with the details of both and ``change``: entered, left, same or changed."""
    before = old.select("user_id", F.lit(True).alias("was"), *(F.col(c).alias(f"old_{c}") for c in _DETAILS))
    after = new.select("user_id", F.lit(True).alias("stays"), *(F.col(c).alias(f"new_{c}") for c in _DETAILS))
    same = F.lit(True)
    for c in _DETAILS:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("was").isNull(), "entered").when(F.col("stays").isNull(), "left").when(same, "same").otherwise("changed")
    return before.join(after, "user_id", "full").select(
        "user_id", change.alias("change"), *(f"old_{c}" for c in _DETAILS), *(f"new_{c}" for c in _DETAILS))


def refresh_contrarian_report(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    lines: DataFrame,
    files: DataFrame,
    title_lines: DataFrame,
    out_dir: str,
    min_ratings: int = con.DEFAULT_R,
    n_movies: int = con.DEFAULT_M,
    n_users: int = con.DEFAULT_U,
) -> DataFrame:
    """Apply a delivery to the stored ratings and titles; return how the report changed.

    ``ratings_path`` holds a table of :mod:`marquee.sources.rating_table` and
    ``titles_path`` one of :func:`marquee.plans.delivery.create_title_table`;
    both are updated in place.  Under the new folder ``out_dir`` go the
    rejected lines with their reasons (``rating_rejects``, ``title_rejects``),
    the new ``report`` as headerless CSV, and its ``changes``.  Running the same
    delivery again changes nothing.
    """
    check_positive(min_ratings=min_ratings, n_movies=n_movies, n_users=n_users)

    def stored_report(name: str) -> DataFrame:
        report = con.contrarian_report(read_rating_table(spark, ratings_path), read_bucketed(spark, titles_path), min_ratings, n_movies, n_users)
        report.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    old = stored_report("report_before")
    rf.rejected_lines(lines).write.parquet(f"{out_dir}/rating_rejects")
    tl.title_rejects(title_lines).write.parquet(f"{out_dir}/title_rejects")
    dlv.apply_rating_delivery(spark, ratings_path, lines, files)
    dlv.apply_title_delivery(spark, titles_path, title_lines)
    new = stored_report("report_after")
    writers.write_report_csv(new, f"{out_dir}/report", single_file=True)
    report_changes(old, new).write.parquet(f"{out_dir}/changes")
    return spark.read.parquet(f"{out_dir}/changes")


# Reference SQL over the given tables: both reports in full, compared by user.
CONTRARIAN_REPORT_REFRESH_SQL = f"""
WITH merged_ratings AS ({dlv.MERGE_RATING_DELIVERY_SQL}),
merged_titles AS ({dlv.MERGE_TITLE_DELIVERY_SQL}),
old_report AS ({con.CONTRARIAN_REPORT_SQL}),
new_report AS ({con.CONTRARIAN_REPORT_SQL.replace("movie_ratings", "merged_ratings").replace("movie_titles", "merged_titles")})
SELECT COALESCE(o.user_id, n.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'entered' WHEN n.user_id IS NULL THEN 'left'
            WHEN (o.title, o.release_year, o.rating_date) IS NOT DISTINCT FROM (n.title, n.release_year, n.rating_date) THEN 'same'
            ELSE 'changed' END AS change,
       o.title AS old_title, o.release_year AS old_release_year, o.rating_date AS old_rating_date,
       n.title AS new_title, n.release_year AS new_release_year, n.rating_date AS new_rating_date
FROM old_report o FULL JOIN new_report n ON o.user_id = n.user_id"""
