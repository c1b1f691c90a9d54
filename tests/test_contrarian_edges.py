"""The contrarian report on a small hand-made delivery that pins every tie rule.

All titles, users and ratings below are made up for these tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.plans import contrarian as con
from marquee.plans.delivery import contrarian_report_from_files
from marquee.sources import rating_files as rf
from marquee.sources import titles as tl

TITLE_LINES = [
    "1,2001,Harbor Lights",
    "2,2003,Winter Orchard",
    "3,1999,Amber Road",
    "4,2004,Salt, Smoke and Rain",
    "5,2004,Tin Compass",
    "6,NULL,Attic Reels",
    "7,1980,A Quiet Field",
]

RATING_FILES = {
    1: "2,2,2005-01-01 7,3,2005-01-02 9,4,2005-01-03 10,4,2005-01-04 30,5,2005-01-05 41,5,2005-01-06 50,5,2005-01-07",
    2: "2,2,2005-02-01 7,3,2005-02-02 9,3,2005-02-03 10,3,2005-02-04 30,5,2005-02-05 60,5,2005-02-06",
    3: "30,4,2005-03-01 41,4,2005-03-02 9,9 50,3,2005-03-03 60,3,2005-03-04",
    4: "2,5,2005-04-01 10,1,2005-04-02",
    5: "2,5,2005-05-01 7,4,2005-05-02",
    6: "7,4,2005-06-01 9,5,2005-06-02",
    7: "2,5,2005-07-01 30,1,2005-07-02 41,1,2005-07-03",
}

EXPECTED = [
    (2, "Salt, Smoke and Rain", 2004, dt.date(2005, 4, 1)),
    (7, "Tin Compass", 2004, dt.date(2005, 5, 2)),
    (9, "Attic Reels", None, dt.date(2005, 6, 2)),
]


def file_rows(files=RATING_FILES, line_end="", pad=""):
    rows = []
    for movie, body in files.items():
        path = f"delivery/mv_{movie:07d}.txt"
        rows.append((path, 1, f"{movie}:{line_end}"))
        for i, line in enumerate(body.split(" "), start=2):
            rows.append((path, i, f"{pad}{line}{line_end}"))
    return rows


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def titles_df(spark, lines=TITLE_LINES):
    return spark.createDataFrame(list(enumerate(lines, start=1)), "line_no int, line string")


def report(spark, rows=None, title_lines=TITLE_LINES, r=3, m=2, u=3):
    lines = lines_df(spark, rows if rows is not None else file_rows())
    return contrarian_report_from_files(lines, titles_df(spark, title_lines), r, m, u)


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_expected_report(spark):
    assert sorted_rows(report(spark)) == EXPECTED


def test_stages(spark):
    parsed = rf.consolidated_ratings(lines_df(spark, file_rows())).withColumn(
        "loaded_at", F.lit(None).cast("timestamp")
    )
    assert parsed.count() == 26
    stages = con.contrarian_stages(parsed, tl.title_catalogue(titles_df(spark)), 3, 2, 3)
    top = [(r.movie_id, r.avg_rating) for r in stages["top_movies"].orderBy("rank_no").collect()]
    assert top == [(1, 4.0), (2, 3.5)]
    cohort = sorted((r.user_id, r.avg_rating) for r in stages["cohort"].collect())
    assert cohort == [(2, 2.0), (7, 3.0), (9, 3.5), (10, 3.5), (30, 5.0)]
    assert [r.user_id for r in stages["contrarians"].orderBy("rank_no").collect()] == [2, 7, 9]


def test_no_movie_reaches_support(spark):
    df = report(spark, r=100)
    assert df.collect() == []
    assert df.columns == ["user_id", "title", "release_year", "rating_date"]


def test_more_contrarians_than_cohort(spark):
    assert len(report(spark, u=25).collect()) == 5


def test_fewer_movies_than_m(spark):
    assert sorted_rows(report(spark, r=6, m=5)) == EXPECTED


def test_uncatalogued_favourite_gives_no_row(spark):
    titles = [t for t in TITLE_LINES if not t.startswith("6,")]
    assert sorted_rows(report(spark, title_lines=titles)) == EXPECTED[:2]


def test_same_title_and_year_falls_to_movie_id(spark):
    files = dict(RATING_FILES)
    files[8] = "2,5,2005-08-01"
    titles = TITLE_LINES + ["8,2004,Salt, Smoke and Rain"]
    assert sorted_rows(report(spark, rows=file_rows(files), title_lines=titles)) == EXPECTED


def test_crlf_padding_and_empty_file(spark):
    rows = file_rows(line_end="\r", pad=" ")
    assert sorted_rows(report(spark, rows=rows)) == EXPECTED


def test_bad_line_is_rejected_and_ignored(spark):
    rows = file_rows() + [("delivery/mv_0000001.txt", 9, "11,five,2005-01-08")]
    lines = lines_df(spark, rows)
    rejects = [tuple(r) for r in rf.rejected_lines(lines).collect()]
    assert rejects == [("delivery/mv_0000001.txt", 9, "11,five,2005-01-08", "bad_rating")]
    assert sorted_rows(report(spark, rows=rows)) == EXPECTED


def test_second_header_rejects_file(spark):
    rows = file_rows() + [("delivery/mv_0000005.txt", 4, "3:")]
    lines = lines_df(spark, rows)
    reasons = {r.reason for r in rf.rejected_lines(lines).collect()}
    assert reasons == {"second_header"}
    assert rf.rejected_lines(lines).count() == 4
    parsed = rf.consolidated_ratings(lines)
    assert parsed.where("movie_id = 5").count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_ties_at_the_cut_are_stable(spark, partitions):
    """Ten movies share one average; the same three win however rows are split."""
    rows = []
    titles = []
    for movie in range(1, 11):
        titles.append(f"{movie},2000,Same {movie % 4}")
        body = " ".join(f"{user},3,2005-01-0{user}" for user in range(1, 4))
        rows += file_rows({movie: body})
    lines = lines_df(spark, rows).repartition(partitions)
    parsed = rf.consolidated_ratings(lines).withColumn("loaded_at", F.lit(None).cast("timestamp"))
    top = con.top_movies(con.current_ratings(parsed), tl.title_catalogue(titles_df(spark, titles)), 3, 3)
    assert [r.movie_id for r in top.orderBy("rank_no").collect()] == [4, 8, 1]


def test_parameters_below_one_are_rejected(spark):
    lines = lines_df(spark, file_rows())
    with pytest.raises(ValueError):
        contrarian_report_from_files(lines, titles_df(spark), 0, 2, 3)
    with pytest.raises(ValueError):
        contrarian_report_from_files(lines, titles_df(spark), 3, 2, 0)


def test_movies_tied_at_the_cut_are_listed_with_their_selection(spark):
    board = spark.createDataFrame(
        [(1, 11, 4.5, 2001, "A"), (2, 12, 4.0, 2002, "B"), (3, 13, 4.0, 2003, "C"), (4, 14, 3.0, 2004, "D")],
        "rank_no int, movie_id int, avg_rating double, release_year int, title string")
    rows = con.top_movie_cut_ties(board, 2).collect()
    assert sorted((r.movie_id, r.selected) for r in rows) == [(12, True), (13, False)]
