"""Parsing of the raw title catalogue.

Each line is ``movie_id,release_year,title`` with no quoting: the line is split
at its first two commas, so later commas belong to the title.  One trailing
CR is dropped and every field is trimmed of characters up to U+0020; the year
may be the text ``NULL``.  Titles are otherwise kept exactly, with no case or
Unicode normalisation.  When several good lines carry one id, the last one
(highest line_no) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import DIGITS_PATTERN, drop_trailing_cr, parse_int_digits, trim_controls

CATALOGUE_COLUMNS = ["movie_id", "release_year", "title"]


def parsed_title_lines(title_lines: DataFrame) -> DataFrame:
    """Every line with its parse: line_no, line, movie_id, release_year, title, reason."""
    clean = drop_trailing_cr(F.col("line"))
    parts = F.split(clean, ",", 3)
    id_text = trim_controls(F.get(parts, 0))
    year_text = trim_controls(F.get(parts, 1))
    title = trim_controls(F.get(parts, 2))
    movie_id = parse_int_digits(id_text)
    year_is_null_token = year_text == F.lit("NULL")
    year = parse_int_digits(year_text)
    reason = (
        F.when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(movie_id.isNull(), F.lit("bad_id"))
        .when(~(year_is_null_token | (year_text.rlike(DIGITS_PATTERN) & year.isNotNull())), F.lit("bad_year"))
        .when(title == F.lit(""), F.lit("empty_title"))
    )
    return title_lines.select(
        "line_no",
        "line",
        movie_id.alias("movie_id"),
        F.when(~year_is_null_token, year).alias("release_year"),
        title.alias("title"),
        reason.alias("reason"),
    )


def title_catalogue(title_lines: DataFrame) -> DataFrame:
    """One row per movie id from the accepted lines, the last line winning."""
    good = parsed_title_lines(title_lines).where(F.col("reason").isNull())
    last = F.max(F.struct("line_no", "release_year", "title")).alias("last")
    return good.groupBy("movie_id").agg(last).select(
        "movie_id", F.col("last.release_year").alias("release_year"), F.col("last.title").alias("title")
    )


def title_rejects(title_lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed: line_no, line, reason."""
    bad = parsed_title_lines(title_lines).where(F.col("reason").isNotNull())
    return bad.select("line_no", "line", "reason")


def write_catalogue(title_lines: DataFrame, catalogue_path: str, rejects_path: str) -> None:
    """Write the typed catalogue and the rejected lines, replacing earlier output."""
    title_catalogue(title_lines).write.mode("overwrite").parquet(catalogue_path)
    title_rejects(title_lines).write.mode("overwrite").parquet(rejects_path)


# ---------------------------------------------------------------------------
# Reference SQL over ``title_lines``; the tests compare the functions above
# with it.

TITLE_LINES_PARSED_SQL = r"""
title_clean AS (
  SELECT line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM title_lines),
title_fields AS (
  SELECT line_no, line,
         regexp_full_match(clean, '(?s)[^,]*,[^,]*,.*') AS has_three,
         regexp_replace(regexp_extract(clean, '(?s)^([^,]*),([^,]*),(.*)$', 1),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS id_text,
         regexp_replace(regexp_extract(clean, '(?s)^([^,]*),([^,]*),(.*)$', 2),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS year_text,
         regexp_replace(regexp_extract(clean, '(?s)^([^,]*),([^,]*),(.*)$', 3),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title
  FROM title_clean),
title_parsed AS (
  SELECT line_no, line, title,
         CASE WHEN regexp_full_match(id_text, '[0-9]+') THEN TRY_CAST(id_text AS INTEGER) END AS movie_id,
         CASE WHEN regexp_full_match(year_text, '[0-9]+') THEN TRY_CAST(year_text AS INTEGER) END AS year_num,
         year_text, has_three
  FROM title_fields),
title_checked AS (
  SELECT line_no, line, movie_id, year_num AS release_year, title,
         CASE WHEN NOT has_three THEN 'too_few_fields'
              WHEN movie_id IS NULL THEN 'bad_id'
              WHEN year_text <> 'NULL' AND year_num IS NULL THEN 'bad_year'
              WHEN title = '' THEN 'empty_title' END AS reason
  FROM title_parsed),
title_catalogue AS (
  SELECT movie_id, release_year, title FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn
    FROM title_checked WHERE reason IS NULL) x
  WHERE rn = 1)"""

LOAD_TITLE_CATALOGUE_SQL = (
    "WITH " + TITLE_LINES_PARSED_SQL + "\nSELECT movie_id, release_year, title FROM title_catalogue"
)
TITLE_LINE_REJECTS_SQL = (
    "WITH " + TITLE_LINES_PARSED_SQL + "\n"
    "SELECT line_no, line, reason FROM title_checked WHERE reason IS NOT NULL"
)
