"""Load the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas

TABLE_SCHEMAS = {
    "movie_ratings": schemas.MOVIE_RATINGS,
    "movie_titles": schemas.MOVIE_TITLES,
    "rating_lines": schemas.RATING_LINES,
    "delivery_files": schemas.DELIVERY_FILES,
    "title_lines": schemas.TITLE_LINES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Declaring the schema skips inference and fixes the column types, so every
    job sees the same types whatever wrote the files.  Only the columns a job
    selects are read, and its filters are pushed into the scan.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_ratings")


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_titles")
