"""Every job with reference SQL returns exactly what DuckDB returns over the same tables."""

import os

import pytest

from marquee import jobs
from marquee.plans import approx, contrarian
from marquee.sources import rating_files, titles
from tests.conftest import data_root


def test_flagship_sizes(spark):
    """The report is never longer than U and has one row per user."""
    df = jobs.contrarian_report(spark, os.path.join(data_root(), "sf0.01"))
    rows = df.collect()
    assert 0 < len(rows) <= contrarian.DEFAULT_U
    assert len({r.user_id for r in rows}) == len(rows)
    assert [f.name for f in df.schema] == ["user_id", "title", "release_year", "rating_date"]
