"""The daily run over stored tables: its changes against reference SQL, its outputs, and a second run."""

import glob
import os

import pytest

from marquee import jobs
from marquee.operators.upsert import read_bucketed
from marquee.plans import contrarian as con
from marquee.plans import delivery, refresh
from marquee.sources import rating_table
from marquee.sources.tables import ratings, read_table, titles
from tests.conftest import data_root
from tests.oracle import assert_matches


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_refresh_matches_reference_sql(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    assert assert_matches(jobs.contrarian_report_refresh(spark, data_dir), data_dir, refresh.CONTRARIAN_REPORT_REFRESH_SQL)


def test_second_run_changes_nothing_and_outputs_are_complete(spark, scratch):
    data_dir = os.path.join(data_root(), "sf0.01")
    stored, catalogue = os.path.join(scratch, "ratings"), os.path.join(scratch, "titles")
    rating_table.create_rating_table(ratings(spark, data_dir), stored)
    delivery.create_title_table(titles(spark, data_dir), catalogue)
    given = [read_table(spark, data_dir, name) for name in ("rating_lines", "delivery_files", "title_lines")]
    runs = [refresh.refresh_contrarian_report(spark, stored, catalogue, *given, os.path.join(scratch, run), 20, 4, 10) for run in ("first", "second")]
    first, second = ({r.user_id: r for r in run.collect()} for run in runs)
    assert {r.change for r in second.values()} == {"same"} and len(second) == 10
    renewed = {u: r.new_title for u, r in first.items() if r.change != "left"}
    assert renewed == {u: r.new_title for u, r in second.items()}
    report = con.contrarian_report(rating_table.read_rating_table(spark, stored), read_bucketed(spark, catalogue), 20, 4, 10)
    assert {r.user_id: r.title for r in report.collect()} == renewed
    (part,) = glob.glob(os.path.join(scratch, "first", "report", "part-*"))
    assert [int(line.split(",")[0]) for line in open(part)] == sorted(renewed)
    assert spark.read.parquet(os.path.join(scratch, "first", "rating_rejects")).where("reason IS NULL").count() == 0
    assert spark.read.parquet(os.path.join(scratch, "first", "title_rejects")).count() == jobs.title_line_rejects(spark, data_dir).count() > 0
