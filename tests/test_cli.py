"""The command line, run inside the test session."""

import glob
import os

from marquee import __main__ as cli
from marquee import jobs
from tests.conftest import data_root


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "contrarian_report" in names and "export_rating_files" in names and "_current" not in names


def test_report_from_tables(spark, scratch):
    data = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch, "out")
    assert cli.main(["report", "--data", data, "--out", out], spark) == 0
    (part,) = glob.glob(os.path.join(out, "report", "part-*"))
    assert len(open(part).read().splitlines()) == jobs.contrarian_report(spark, data).count()


def test_run_writes_a_job(spark, scratch):
    data = os.path.join(data_root(), "sf0.001")
    out = os.path.join(scratch, "top")
    assert cli.main(["run", "top_movies", "--data", data, "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == jobs.top_movies(spark, data).count()
