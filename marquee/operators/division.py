"""Relational division: the keys related to every member of a small set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import with_group_size


def covers_all(
    facts: DataFrame,
    members: DataFrame,
    key: str,
    member: str,
    value: str | None = None,
) -> DataFrame:
    """Keys of ``facts`` that hold a row for every row of ``members``.

    ``members`` is a bounded set (a top-k list), so it is broadcast with its
    own size attached; the facts are filtered to it without a shuffle and
    counted per key in one aggregation.  ``facts`` must hold at most one row
    per (key, member).  Returns ``key``, ``n_rated`` and, when ``value`` is
    given, ``avg_<value>`` over the covered members only.  Empty when
    ``members`` is empty.
    """
    sized = with_group_size(members.select(member), "n_members")
    joined = facts.join(F.broadcast(sized), member)
    aggs = [F.count(F.lit(1)).alias("n_rated"), F.max("n_members").alias("n_members")]
    if value is not None:
        aggs.append(F.avg(value).alias(f"avg_{value}"))
    grouped = joined.groupBy(key).agg(*aggs)
    return grouped.where(F.col("n_rated") == F.col("n_members")).drop("n_members")


def covers_some(facts: DataFrame, members: DataFrame, key: str, member: str) -> DataFrame:
    """Keys with a row for at least one but not every member: ``key``, ``n_rated``."""
    sized = with_group_size(members.select(member), "n_members")
    joined = facts.join(F.broadcast(sized), member)
    grouped = joined.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rated"), F.max("n_members").alias("n_members")
    )
    return grouped.where(F.col("n_rated") < F.col("n_members")).drop("n_members")
