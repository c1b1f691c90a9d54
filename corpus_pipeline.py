"""Prepare a text corpus for training, stage by stage.

Each stage is a function of ``(spark, docs, data_dir)`` that returns the
documents it keeps, in their columns.  ``data_dir`` holds the tables that a
stage learns from or compares with.  :func:`run` applies all stages to the
``documents`` table and writes what each one keeps before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decontamination, line_dedup, mixing, ngram_join, toxicity
from marquee.llm.staging import documents, staged
from marquee.session import ship_package


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic, by a lexicon learned from the labelled ones."""
    ship_package(spark)
    lexicon = toxicity.lexicon_from_labels(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, lexicon)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has too."""
    ship_package(spark)
    return line_dedup.delete_repeated_passages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    ship_package(spark)
    return ngram_join.drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_documents(docs, mixing.cycled_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_passages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of a data folder's documents, after all stages."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
