"""Line-level parsing rules of rating files and the title catalogue.

The lines below are made up for these tests, including the deliberately
broken ones.
"""

import datetime as dt

from marquee.sources import rating_files as rf
from marquee.sources import titles as tl


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_data_line_rules(spark):
    path = "d/mv_0000042.txt"
    rows = [
        (path, 1, " 42:\r"),
        (path, 2, "101,5,2005-01-01"),
        (path, 3, "  102 , -1 , 2005-02-28 \r"),
        (path, 4, "9,9"),
        (path, 5, ""),
        (path, 6, "103,4,2005-02-30"),
        (path, 7, "104,4"),
        (path, 8, "105,4,2005-01-01,x"),
        (path, 9, "user106,4,2005-01-01"),
        (path, 10, "107,four,2005-01-01"),
        (path, 11, "108;4;2005-01-01"),
        (path, 12, " 109,4,2005-01-01"),
        (path, 13, "110,+3,2005-03-01"),
        (path, 14, "99999999999999999999,3,2005-03-01"),
        (path, 15, "111,3,2005-3-01"),
        (path, 16, "101,5,2005-01-01"),
    ]
    lines = lines_df(spark, rows)
    accepted = sorted(tuple(r) for r in rf.consolidated_ratings(lines).collect())
    assert accepted == [
        (101, 42, 5, dt.date(2005, 1, 1)),
        (101, 42, 5, dt.date(2005, 1, 1)),
        (102, 42, -1, dt.date(2005, 2, 28)),
        (110, 42, 3, dt.date(2005, 3, 1)),
    ]
    reasons = {r.line_no: r.reason for r in rf.rejected_lines(lines).collect()}
    assert reasons == {
        6: "bad_date",
        8: "bad_fields",
        9: "bad_user",
        10: "bad_rating",
        11: "bad_fields",
        12: "bad_user",
        14: "bad_user",
        15: "bad_date",
    }
    short = sorted((r.line_no, r.n_chars) for r in rf.short_lines(lines).collect())
    assert short == [(4, 3), (5, 0), (7, 5)]


def test_file_level_rejections(spark):
    rows = [
        ("d/a.txt", 1, "no header here"),
        ("d/a.txt", 2, "1,2,2005-01-01"),
        ("d/b.txt", 1, "7:"),
        ("d/b.txt", 2, "1,2,2005-01-01"),
        ("d/b.txt", 3, " 8: "),
        ("d/c.txt", 1, "9:"),
        ("d/c.txt", 2, "1,2,2005-01-01"),
    ]
    lines = lines_df(spark, rows)
    rejects = sorted((r.file_path, r.line_no, r.reason) for r in rf.rejected_lines(lines).collect())
    assert rejects == [
        ("d/a.txt", 1, "no_header"),
        ("d/a.txt", 2, "no_header"),
        ("d/b.txt", 1, "second_header"),
        ("d/b.txt", 2, "second_header"),
        ("d/b.txt", 3, "second_header"),
    ]
    assert [tuple(r) for r in rf.consolidated_ratings(lines).collect()] == [(1, 9, 2, dt.date(2005, 1, 1))]
    keyed = sorted((r.file_path, r.line_no, r.movie_id) for r in rf.header_keyed_lines(lines).collect())
    assert keyed == [("d/b.txt", 2, 7), ("d/b.txt", 3, 7), ("d/c.txt", 2, 9)]


def test_inventory_counts_empty_files(spark):
    rows = [("d/b.txt", 1, "7:"), ("d/b.txt", 2, "1,2,2005-01-01"), ("d/b.txt", 3, "x")]
    files = spark.createDataFrame(
        [("d/b.txt", 20, dt.datetime(2006, 1, 2)), ("d/empty.txt", 0, dt.datetime(2006, 1, 3))],
        "file_path string, n_bytes bigint, arrived_at timestamp",
    )
    inv = {r.file_path: r for r in rf.file_inventory(files, lines_df(spark, rows)).collect()}
    assert inv["d/empty.txt"].status == "empty" and inv["d/empty.txt"].n_lines == 0
    b = inv["d/b.txt"]
    assert (b.n_lines, b.header_movie_id, b.n_data_lines, b.n_short, b.status) == (3, 7, 2, 1, "ok")


def test_title_lines(spark):
    rows = [
        (1, "1,2001,Harbor Lights"),
        (2, " 2 , NULL , Winter, Orchard \r"),
        (3, "3,1999"),
        (4, ""),
        (5, "x,1999,Bad Id"),
        (6, "4,19x9,Bad Year"),
        (7, "5,2000,   "),
        (8, "6\t2000\tTabbed"),
        (9, "1,2002,Harbor Lights Returns"),
        (10, "7,1990,Café"),
    ]
    df = spark.createDataFrame(rows, "line_no int, line string")
    cat = sorted(tuple(r) for r in tl.title_catalogue(df).collect())
    assert cat == [
        (1, 2002, "Harbor Lights Returns"),
        (2, None, "Winter, Orchard"),
        (7, 1990, "Café"),
    ]
    rejects = sorted((r.line_no, r.reason) for r in tl.title_rejects(df).collect())
    assert rejects == [
        (3, "too_few_fields"),
        (4, "too_few_fields"),
        (5, "bad_id"),
        (6, "bad_year"),
        (7, "empty_title"),
        (8, "too_few_fields"),
    ]
