"""Jobs that write their outputs: consolidation, catalogue, de-duplication, the whole report job,
export replacement and saved model factors."""

import glob
import os

import pytest

from marquee import jobs
from marquee.plans import audits, delivery
from marquee.sources import rating_files as rf
from marquee.sources import titles as tl
from marquee.sources.tables import read_table
from tests.conftest import data_root


def _dir(scale="sf0.001"):
    return os.path.join(data_root(), scale)


def test_consolidation_writes_and_replaces(spark, scratch):
    lines = read_table(spark, _dir(), "rating_lines")
    files = read_table(spark, _dir(), "delivery_files")
    ratings_path, rejects_path = os.path.join(scratch, "r"), os.path.join(scratch, "x")
    first = rf.consolidate_delivery(lines, files, ratings_path, rejects_path)
    again = rf.consolidate_delivery(lines, files, ratings_path, rejects_path)
    assert first == again
    assert first.n_input_files == files.count()
    assert first.n_input_files > lines.select("file_path").distinct().count()
    assert first.n_ratings == rf.consolidated_ratings(lines).count()
    assert set(spark.read.parquet(rejects_path).columns) == {"file_path", "line_no", "line", "reason"}


def test_catalogue_and_dedupe_writers(spark, scratch):
    tl.write_catalogue(read_table(spark, _dir(), "title_lines"), os.path.join(scratch, "t"), os.path.join(scratch, "tr"))
    catalogue = spark.read.parquet(os.path.join(scratch, "t"))
    assert catalogue.count() == catalogue.select("movie_id").distinct().count() > 0
    assert spark.read.parquet(os.path.join(scratch, "tr")).count() > 0
    audits.write_deduped_ratings(jobs.ratings(spark, _dir()), os.path.join(scratch, "d"))
    deduped = spark.read.parquet(os.path.join(scratch, "d"))
    assert deduped.count() == jobs.ratings(spark, _dir()).select("user_id", "movie_id").distinct().count()


def test_whole_report_job(spark, scratch):
    out = os.path.join(scratch, "job")
    counts = delivery.run_report_job(
        read_table(spark, _dir("sf0.01"), "rating_lines"),
        read_table(spark, _dir("sf0.01"), "delivery_files"),
        read_table(spark, _dir("sf0.01"), "title_lines"),
        out,
    )
    expected = sorted(jobs.contrarian_report_from_files(spark, _dir("sf0.01")).collect())
    assert counts["report_rows"] == len(expected) > 0
    (part,) = glob.glob(os.path.join(out, "report", "part-*"))
    ids = [int(line.split(",")[0]) for line in open(part).read().splitlines()]
    assert ids == sorted(r.user_id for r in expected)
    with pytest.raises(Exception):
        delivery.run_report_job(
            read_table(spark, _dir("sf0.01"), "rating_lines"),
            read_table(spark, _dir("sf0.01"), "delivery_files"),
            read_table(spark, _dir("sf0.01"), "title_lines"),
            out,
        )
