"""Line-by-line reading of raw files and the consolidated text form.

File contents are made up for these tests.
"""

import os
import random
import re

import pytest

from marquee import jobs, schemas
from marquee.sources import consolidated_text as ct
from marquee.sources import rating_files as rf
from marquee.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.fixture
def tiny_blocks(spark):
    """Cut files into blocks of a few bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "23", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_consolidated_text_and_its_rejects(spark, scratch):
    texts = ["7: seven:", " 12 ,+4,2005-01-02\r", "9,9", "1,2,2005-02-30", "x1,2,2005-02-03", "1,2.5,2005-02-03", "1,2,3,2005-02-03", "8:", "5,0,2004-02-29"]
    lines = [("d/a", i, t) for i, t in enumerate(texts, start=1)] + [("d/b", 1, "none"), ("d/b", 2, "3,3,2001-01-01")]
    path = os.path.join(scratch, "text")
    ct.write_consolidated_text(spark.createDataFrame(lines, schemas.RATING_LINES), path)
    written = {r.value for r in spark.read.text(path).collect()}
    assert " 12 ,+4,2005-01-02,7" in written and "3,3,2001-01-01,none" in written and len(written) == 7
    ratings = ct.load_consolidated_text(spark, path, os.path.join(scratch, "r"), os.path.join(scratch, "x"))
    assert sorted((r.user_id, r.movie_id, r.rating, str(r.rating_date)) for r in ratings.collect()) == [(5, 7, 0, "2004-02-29"), (12, 7, 4, "2005-01-02")]
    rejects = {r.line: r.reason for r in spark.read.parquet(os.path.join(scratch, "x")).collect()}
    assert sorted(rejects.values()) == ["bad_date", "bad_fields", "bad_movie", "bad_rating", "bad_user"]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_consolidated_text_matches_reference_sql(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_matches(jobs.load_consolidated_ratings(spark, data_dir), data_dir, ct.LOAD_CONSOLIDATED_RATINGS_SQL)


def test_accepted_files_give_the_same_ratings_as_their_consolidation(spark, scratch):
    lines = read_table(spark, os.path.join(data_root(), "sf0.01"), "rating_lines")
    good = lines.join(rf.file_summary(lines).where("status = 'ok'").select("file_path"), "file_path", "left_semi")
    ct.write_consolidated_text(good, os.path.join(scratch, "text"))
    loaded = ct.load_consolidated_text(spark, os.path.join(scratch, "text"), os.path.join(scratch, "r"), os.path.join(scratch, "x"))
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, rf.consolidated_ratings(good).collect()))
