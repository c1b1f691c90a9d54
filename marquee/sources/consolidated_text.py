"""The consolidated text form of ratings: ``user,rating,date,movie`` lines without a header.

All rating files of a delivery become one dataset of such lines, which other
tools read too.  Writing it checks nothing but the length of a line; reading it
back is strict, and sets aside every line that is no rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import drop_trailing_cr, parse_bigint_digits, parse_int_digits, parse_iso_date, parse_signed_int, trim_controls
from marquee.sources.rating_files import RATING_COLUMNS, SHORT_LINE_MAX


def consolidated_lines(lines: DataFrame) -> DataFrame:
    """Every later line of a rating file with its file's movie appended, as ``value``.

    The movie is whatever stands before the first colon of line 1.  Lines of 7
    characters or fewer are dropped.  Line 1 of each file is found by an
    aggregation and joined back, so a large file is spread over many tasks.
    """
    clean = lines.select("file_path", "line_no", drop_trailing_cr(F.col("line")).alias("clean"))
    heads = clean.where(F.col("line_no") == 1).groupBy("file_path").agg(F.max(F.substring_index("clean", ":", 1)).alias("movie"))
    data = clean.where((F.col("line_no") > 1) & (F.length("clean") > SHORT_LINE_MAX))
    return data.join(heads, "file_path", "left").select(F.concat("clean", F.lit(","), F.coalesce("movie", F.lit(""))).alias("value"))


def write_consolidated_text(lines: DataFrame, path: str) -> None:
    """Write the consolidated text of rating files, replacing any earlier one at ``path``."""
    consolidated_lines(lines).write.mode("overwrite").option("lineSep", "\n").text(path)


def parsed_text(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a consolidated text with its fields and, when it is no rating, the ``reason``."""
    text = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"), F.split("value", ",", -1).alias("fields"))
    field = lambda i: trim_controls(F.get("fields", F.lit(i)))
    typed = text.select(
        "line",
        F.size("fields").alias("n_fields"),
        parse_bigint_digits(field(0)).alias("user_id"),
        parse_int_digits(field(3)).alias("movie_id"),
        parse_signed_int(field(1)).alias("rating"),
        parse_iso_date(field(2)).alias("rating_date"),
    )
    reason = F.when(F.col("n_fields") != 4, F.lit("bad_fields"))
    for column, name in (("user_id", "bad_user"), ("rating", "bad_rating"), ("rating_date", "bad_date"), ("movie_id", "bad_movie")):
        reason = reason.when(F.col(column).isNull(), F.lit(name))
    return typed.withColumn("reason", reason)


def load_consolidated_text(spark: SparkSession, path: str, ratings_path: str, rejects_path: str) -> DataFrame:
    """Load a consolidated text as typed ratings and return them; rejected lines are written with their reason.

    Both outputs replace earlier ones.  Repeated lines stay.
    """
    parsed = parsed_text(spark, path)
    parsed.where("reason IS NULL").select(*RATING_COLUMNS).write.mode("overwrite").parquet(ratings_path)
    parsed.where("reason IS NOT NULL").select("line", "reason").write.mode("overwrite").parquet(rejects_path)
    return spark.read.parquet(ratings_path)


# Reference SQL over rating_lines: the text is made and parsed in one query.
LOAD_CONSOLIDATED_RATINGS_SQL = r"""
WITH clean_lines AS (
  SELECT file_path, line_no, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM rating_lines),
heads AS (SELECT file_path, MAX(split_part(clean, ':', 1)) AS movie FROM clean_lines WHERE line_no = 1 GROUP BY file_path),
fields AS (
  SELECT list_transform(string_split(clean || ',' || COALESCE(movie, ''), ','),
                        lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
  FROM clean_lines LEFT JOIN heads USING (file_path)
  WHERE line_no > 1 AND length(clean) > 7),
typed AS (
  SELECT CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS rating,
         CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(TRY_STRPTIME(f[3], '%Y-%m-%d') AS DATE) END AS rating_date
  FROM fields WHERE len(f) = 4)
SELECT * FROM typed WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND rating_date IS NOT NULL"""
