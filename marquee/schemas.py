"""Spark schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

# Consolidated rating history: one row per loaded rating.
MOVIE_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("rating_date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Title catalogue: one row per movie.
MOVIE_TITLES = T.StructType(
    [
        T.StructField("movie_id", T.IntegerType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("title", T.StringType()),
    ]
)

# Raw lines of per-movie rating files, one row per line.
RATING_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Listing of a delivery folder, one row per file.
DELIVERY_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Raw catalogue re-delivery, one row per line.
TITLE_LINES = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# The contrarian report.
REPORT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_year", T.IntegerType()),
        T.StructField("rating_date", T.DateType()),
    ]
)
