"""Consolidation of per-movie rating files.

A delivery arrives as rows of ``(file_path, line_no, line)``.  Line 1 of a file
is its header ``<movie_id>:``; every later line is ``user_id,rating,date``.
Parsing works on lines, never on whole files, so a file of any size is spread
over many tasks:

* one aggregation per file (combined map-side) yields the header's movie id,
  line counts and whether a second header hides in the file;
* that per-file summary, one row per file, is joined back to the lines; the
  adaptive planner broadcasts it when small, else splits skewed files;
* each data line is then parsed by column expressions alone.

Rules: one trailing CR is dropped from every line; header and fields are
trimmed of characters up to U+0020; a file whose line 1 is no header, or that
holds a second header, is rejected whole; later lines of 7 characters or
fewer (counted before trimming) are dropped silently; every other line needs
exactly three fields: digits fitting a bigint, an optionally signed int and
a real ``yyyy-MM-dd`` date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import (
    drop_trailing_cr,
    header_movie_id,
    is_header,
    parse_bigint_digits,
    parse_iso_date,
    parse_signed_int,
    trim_controls,
)

SHORT_LINE_MAX = 7

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rating_date"]
REJECT_COLUMNS = ["file_path", "line_no", "line", "reason"]


def _clean(lines: DataFrame) -> DataFrame:
    return lines.select("file_path", "line_no", "line", drop_trailing_cr(F.col("line")).alias("clean"))


def _is_data_line() -> Column:
    return F.col("line_no") > 1


def file_summary(lines: DataFrame) -> DataFrame:
    """One row per file: header_movie_id, n_lines, n_data_lines, n_short, n_later_headers, status.

    status is ``no_header`` when line 1 is not a header (or is missing),
    ``second_header`` when a later line is one too, else ``ok``.
    """
    clean = _clean(lines)
    data = _is_data_line()
    summary = clean.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("line_no") == 1, header_movie_id(F.col("clean")))).alias("header_movie_id"),
        F.count(F.when(data, F.lit(1))).alias("n_data_lines"),
        F.count(F.when(data & (F.length("clean") <= SHORT_LINE_MAX), F.lit(1))).alias("n_short"),
        F.count(F.when(data & is_header(F.col("clean")), F.lit(1))).alias("n_later_headers"),
    )
    status = (
        F.when(F.col("header_movie_id").isNull(), F.lit("no_header"))
        .when(F.col("n_later_headers") > 0, F.lit("second_header"))
        .otherwise(F.lit("ok"))
    )
    return summary.withColumn("status", status)


def _parsed_lines(lines: DataFrame) -> DataFrame:
    """Each line split and typed once: adds clean, kind, user_id, rating, rating_date, line_reason.

    The steps are separate projections so that the split, the trims and the
    casts are computed once per line and later steps read their results.
    """
    fields = _clean(lines).withColumn("fields", F.split(F.col("clean"), ",", -1))
    texts = fields.select(
        "file_path",
        "line_no",
        "line",
        "clean",
        F.size("fields").alias("n_fields"),
        trim_controls(F.get(F.col("fields"), 0)).alias("user_text"),
        trim_controls(F.get(F.col("fields"), 1)).alias("rating_text"),
        trim_controls(F.get(F.col("fields"), 2)).alias("date_text"),
    )
    typed = texts.select(
        "file_path",
        "line_no",
        "line",
        "clean",
        "n_fields",
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.length("clean") <= SHORT_LINE_MAX, F.lit("short"))
        .otherwise(F.lit("data"))
        .alias("kind"),
        parse_bigint_digits(F.col("user_text")).alias("user_id"),
        parse_signed_int(F.col("rating_text")).alias("rating"),
        parse_iso_date(F.col("date_text")).alias("rating_date"),
    )
    line_reason = (
        F.when(F.col("n_fields") != 3, F.lit("bad_fields"))
        .when(F.col("user_id").isNull(), F.lit("bad_user"))
        .when(F.col("rating").isNull(), F.lit("bad_rating"))
        .when(F.col("rating_date").isNull(), F.lit("bad_date"))
    )
    return typed.withColumn("line_reason", F.when(F.col("kind") == "data", line_reason))


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's movie id and status, and its own parse.

    Columns: file_path, line_no, line, clean, kind, user_id, rating,
    rating_date, movie_id, file_status, reason.  ``kind`` is ``header`` for
    line 1, ``short`` for a later line of 7 characters or fewer, else
    ``data``.  ``reason`` is the line's reject reason, null when accepted;
    short lines and headers of good files have none.
    """
    summary = file_summary(lines).select(
        "file_path", F.col("header_movie_id").alias("movie_id"), F.col("status").alias("file_status")
    )
    joined = _parsed_lines(lines).join(summary, "file_path")
    reason = F.when(F.col("file_status") != "ok", F.col("file_status")).otherwise(F.col("line_reason"))
    return joined.withColumn("reason", reason).drop("line_reason", "n_fields")


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Accepted data lines with their position: file_path, line_no, user_id, movie_id, rating, rating_date."""
    c = classified_lines(lines)
    ok = c.where((F.col("kind") == "data") & F.col("reason").isNull())
    return ok.select("file_path", "line_no", *RATING_COLUMNS)


def consolidated_ratings(lines: DataFrame) -> DataFrame:
    """The typed ratings of a delivery, one row per accepted line, repeats kept."""
    return accepted_lines(lines).select(*RATING_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every rejected line with its reason: file_path, line_no, line, reason."""
    c = classified_lines(lines)
    return c.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def header_keyed_lines(lines: DataFrame) -> DataFrame:
    """Every later line of a headed file, tagged with the header's movie id."""
    c = classified_lines(lines)
    keyed = c.where(F.col("movie_id").isNotNull() & (F.col("line_no") > 1))
    return keyed.select("file_path", "line_no", "movie_id", "line")


def short_lines(lines: DataFrame) -> DataFrame:
    """Later lines of 7 characters or fewer (after the CR), from every file."""
    clean = _clean(lines)
    short = clean.where(_is_data_line() & (F.length("clean") <= SHORT_LINE_MAX))
    return short.select(
        "file_path", "line_no", "line", F.length("clean").cast("int").alias("n_chars")
    )


def file_inventory(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per listed file: its size, line counts, header and status.

    Files with no lines (empty files) get zero counts and status ``empty``.
    """
    summary = file_summary(lines)
    joined = files.select("file_path", "n_bytes").join(summary, "file_path", "left")
    n_lines = F.coalesce("n_lines", F.lit(0)).cast("long")
    status = F.when(n_lines == 0, F.lit("empty")).otherwise(F.col("status"))
    return joined.select(
        "file_path",
        "n_bytes",
        n_lines.alias("n_lines"),
        "header_movie_id",
        F.coalesce("n_data_lines", F.lit(0)).cast("long").alias("n_data_lines"),
        F.coalesce("n_short", F.lit(0)).cast("long").alias("n_short"),
        status.alias("status"),
    )


def delivery_ratings(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted ratings stamped with their file's arrival time as ``loaded_at``."""
    accepted = accepted_lines(lines)
    arrivals = files.select("file_path", F.col("arrived_at").alias("loaded_at"))
    return accepted.join(arrivals, "file_path").select(*RATING_COLUMNS, "loaded_at")


@dataclass
class ConsolidationResult:
    ratings_path: str
    rejects_path: str
    n_input_files: int
    n_ratings: int
    n_rejects: int


def consolidate_delivery(
    lines: DataFrame, files: DataFrame, ratings_path: str, rejects_path: str
) -> ConsolidationResult:
    """Write a delivery's typed ratings and its rejects, replacing earlier output.

    Returns the paths and counts; the number of input files counts every
    listed file, empty ones included.  The counts are read back from the
    written Parquet, so the parse runs once.
    """
    spark = lines.sparkSession
    consolidated_ratings(lines).write.mode("overwrite").parquet(ratings_path)
    rejected_lines(lines).write.mode("overwrite").parquet(rejects_path)
    return ConsolidationResult(
        ratings_path=ratings_path,
        rejects_path=rejects_path,
        n_input_files=files.select("file_path").distinct().count(),
        n_ratings=spark.read.parquet(ratings_path).count(),
        n_rejects=spark.read.parquet(rejects_path).count(),
    )


# ---------------------------------------------------------------------------
# Reference SQL over ``rating_lines`` and ``delivery_files``; the tests compare
# the functions above with it.

RATING_LINES_CLASSIFIED_SQL = r"""
clean_lines AS (
  SELECT file_path, line_no, line,
         CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS clean
  FROM rating_lines),
trimmed_lines AS (
  SELECT *, regexp_replace(clean, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
  FROM clean_lines),
file_summary AS (
  SELECT file_path,
         COUNT(*) AS n_lines,
         MAX(CASE WHEN line_no = 1 AND regexp_full_match(trimmed, '[0-9]+:')
                  THEN TRY_CAST(rtrim(trimmed, ':') AS INTEGER) END) AS header_movie_id,
         COUNT(*) FILTER (WHERE line_no > 1) AS n_data_lines,
         COUNT(*) FILTER (WHERE line_no > 1 AND length(clean) <= 7) AS n_short,
         COUNT(*) FILTER (WHERE line_no > 1 AND regexp_full_match(trimmed, '[0-9]+:')) AS n_later_headers
  FROM trimmed_lines GROUP BY file_path),
file_status AS (
  SELECT *, CASE WHEN header_movie_id IS NULL THEN 'no_header'
                 WHEN n_later_headers > 0 THEN 'second_header' ELSE 'ok' END AS status
  FROM file_summary),
split_lines AS (
  SELECT c.file_path, c.line_no, c.line, c.clean, s.header_movie_id AS movie_id, s.status,
         string_split(c.clean, ',') AS f
  FROM clean_lines c JOIN file_status s ON c.file_path = s.file_path),
field_text AS (
  SELECT *, len(f) AS n_fields,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS r,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d
  FROM split_lines),
typed_lines AS (
  SELECT *,
         CASE WHEN regexp_full_match(u, '[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(r, '[+-]?[0-9]+') THEN TRY_CAST(r AS INTEGER) END AS rating,
         CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_STRPTIME(d, '%Y-%m-%d') AS DATE) END AS rating_date,
         line_no > 1 AND length(clean) > 7 AS is_data
  FROM field_text),
classified_lines AS (
  SELECT *,
         CASE WHEN status <> 'ok' THEN status
              WHEN is_data THEN CASE WHEN n_fields <> 3 THEN 'bad_fields'
                                     WHEN user_id IS NULL THEN 'bad_user'
                                     WHEN rating IS NULL THEN 'bad_rating'
                                     WHEN rating_date IS NULL THEN 'bad_date' END
         END AS reason
  FROM typed_lines)"""

CONSOLIDATE_RATING_FILES_SQL = (
    "WITH " + RATING_LINES_CLASSIFIED_SQL + "\n"
    "SELECT user_id, movie_id, rating, rating_date FROM classified_lines "
    "WHERE is_data AND reason IS NULL"
)
RATING_LINE_REJECTS_SQL = (
    "WITH " + RATING_LINES_CLASSIFIED_SQL + "\n"
    "SELECT file_path, line_no, line, reason FROM classified_lines WHERE reason IS NOT NULL"
)
PROPAGATE_HEADER_KEY_SQL = (
    "WITH " + RATING_LINES_CLASSIFIED_SQL + "\n"
    "SELECT file_path, line_no, movie_id, line FROM classified_lines "
    "WHERE movie_id IS NOT NULL AND line_no > 1"
)
SHORT_LINE_QUARANTINE_SQL = (
    "WITH " + RATING_LINES_CLASSIFIED_SQL + "\n"
    "SELECT file_path, line_no, line, CAST(length(clean) AS INTEGER) AS n_chars FROM clean_lines "
    "WHERE line_no > 1 AND length(clean) <= 7"
)
RATING_FILE_INVENTORY_SQL = (
    "WITH " + RATING_LINES_CLASSIFIED_SQL + "\n"
    """SELECT d.file_path, d.n_bytes, COALESCE(s.n_lines, 0) AS n_lines, s.header_movie_id,
       COALESCE(s.n_data_lines, 0) AS n_data_lines, COALESCE(s.n_short, 0) AS n_short,
       CASE WHEN COALESCE(s.n_lines, 0) = 0 THEN 'empty' ELSE s.status END AS status
FROM delivery_files d LEFT JOIN file_status s ON d.file_path = s.file_path"""
)


def delivery_load_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery folder: files, empty and rejected files, and line outcomes.

    The folder is the part of ``file_path`` before its last ``/``.  One
    aggregation over the classified lines and one over the listing, joined
    on the folder (one row per delivery).
    """
    folder = F.regexp_extract(F.col("file_path"), r"^(.*)/[^/]*$", 1)
    c = classified_lines(lines).withColumn("delivery", folder)
    per_lines = c.groupBy("delivery").agg(
        F.count_distinct(F.when(F.col("file_status") != "ok", F.col("file_path"))).alias("n_rejected_files"),
        F.count(F.when((F.col("kind") == "data") & F.col("reason").isNull(), F.lit(1))).alias("n_accepted"),
        F.count(F.when(F.col("kind") == "short", F.lit(1))).alias("n_short"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("n_rejected_lines"),
    )
    inventory = file_inventory(files, lines).withColumn("delivery", folder)
    per_files = inventory.groupBy("delivery").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("status") == "empty", F.lit(1))).alias("n_empty_files"),
        F.sum("n_bytes").alias("n_bytes"),
    )
    joined = per_files.join(per_lines, "delivery", "left")
    return joined.select(
        "delivery",
        "n_files",
        "n_empty_files",
        F.coalesce("n_rejected_files", F.lit(0)).alias("n_rejected_files"),
        "n_bytes",
        F.coalesce("n_accepted", F.lit(0)).alias("n_accepted"),
        F.coalesce("n_short", F.lit(0)).alias("n_short"),
        F.coalesce("n_rejected_lines", F.lit(0)).alias("n_rejected_lines"),
    )


DELIVERY_LOAD_SUMMARY_SQL = (
    "WITH " + RATING_LINES_CLASSIFIED_SQL + r""",
per_lines AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS delivery,
         COUNT(DISTINCT CASE WHEN status <> 'ok' THEN file_path END) AS n_rejected_files,
         COUNT(*) FILTER (WHERE is_data AND reason IS NULL) AS n_accepted,
         COUNT(*) FILTER (WHERE line_no > 1 AND NOT is_data) AS n_short,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected_lines
  FROM classified_lines GROUP BY 1),
per_files AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS delivery, COUNT(*) AS n_files,
         COUNT(*) FILTER (WHERE file_path NOT IN (SELECT file_path FROM rating_lines)) AS n_empty_files,
         SUM(n_bytes) AS n_bytes
  FROM delivery_files GROUP BY 1)
SELECT f.delivery, f.n_files, f.n_empty_files, COALESCE(l.n_rejected_files, 0) AS n_rejected_files,
       f.n_bytes, COALESCE(l.n_accepted, 0) AS n_accepted, COALESCE(l.n_short, 0) AS n_short,
       COALESCE(l.n_rejected_lines, 0) AS n_rejected_lines
FROM per_files f LEFT JOIN per_lines l ON f.delivery = l.delivery"""
)


def rejected_line_trend(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Rejected lines per delivery folder, arrival day (UTC) and reason.

    The rejects are joined to the listing (one row per file) for the arrival
    time, then counted in one aggregation.  Columns: delivery, arrival_date,
    reason, n_lines, n_files.
    """
    arrivals = files.select(
        "file_path",
        F.date_from_unix_date(
            F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)).cast("int")
        ).alias("arrival_date"),
    )
    rejects = rejected_lines(lines).join(arrivals, "file_path")
    folder = F.regexp_extract(F.col("file_path"), r"^(.*)/[^/]*$", 1)
    return rejects.groupBy(folder.alias("delivery"), "arrival_date", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_path").alias("n_files")
    )


REJECTED_LINE_TREND_SQL = (
    "WITH " + RATING_LINES_CLASSIFIED_SQL + r"""
SELECT regexp_extract(c.file_path, '^(.*)/[^/]*$', 1) AS delivery,
       CAST(timezone('UTC', d.arrived_at) AS DATE) AS arrival_date, c.reason,
       COUNT(*) AS n_lines, COUNT(DISTINCT c.file_path) AS n_files
FROM classified_lines c JOIN delivery_files d ON c.file_path = d.file_path
WHERE c.reason IS NOT NULL
GROUP BY 1, 2, 3"""
)
