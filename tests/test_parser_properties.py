"""Random rating-file and catalogue lines against the SQL statement of the parsing rules.

The lines are generated for the test from fragments that hit every rule:
headers, padding, carriage returns, no-break spaces, signs, bad dates,
short lines, extra fields and stray separators.
"""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee import schemas
from marquee.sources import rating_files as rf
from marquee.sources import titles as tl
from tests.oracle import assert_matches

FIELD = st.sampled_from(
    ["12", " 12", "12 ", "-3", "+4", "5", "x", "", "99999999999999999999", " 7", "0", "2147483648"]
)
DATE = st.sampled_from(["2005-01-31", "2005-02-30", " 2004-12-01 ", "2005-1-01", "05-01-01", "", "2005-13-01"])
HEADER = st.sampled_from(["7:", " 8: ", "9:\r", "x:", "10", "11:x", "12:"])


@st.composite
def data_line(draw):
    kind = draw(st.integers(0, 5))
    if kind == 0:
        return draw(HEADER)
    if kind == 1:
        return draw(st.sampled_from(["", "9,9", "\r", "1,2,3", "       ", "12345678"]))
    sep = draw(st.sampled_from([",", ",", ",", ";"]))
    parts = [draw(FIELD), draw(FIELD), draw(DATE)]
    if kind == 5:
        parts.append(draw(FIELD))
    return sep.join(parts) + draw(st.sampled_from(["", "", "\r"]))


files = st.lists(
    st.tuples(HEADER, st.lists(data_line(), min_size=0, max_size=8)), min_size=1, max_size=5
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(delivery=files)
def test_rating_lines_match_sql(spark, tmp_path_factory, delivery):
    rows = []
    for i, (header, body) in enumerate(delivery):
        path = f"d/mv_{i:07d}.txt"
        rows.append((path, 1, header))
        rows += [(path, n, line) for n, line in enumerate(body, start=2)]
    folder = str(tmp_path_factory.mktemp("lines"))
    spark.createDataFrame(rows, schemas.RATING_LINES).coalesce(1).write.parquet(
        os.path.join(folder, "rating_lines.parquet")
    )
    lines = spark.read.parquet(os.path.join(folder, "rating_lines.parquet"))
    assert_matches(rf.consolidated_ratings(lines), folder, rf.CONSOLIDATE_RATING_FILES_SQL)
    assert_matches(rf.rejected_lines(lines), folder, rf.RATING_LINE_REJECTS_SQL)
    assert_matches(rf.header_keyed_lines(lines), folder, rf.PROPAGATE_HEADER_KEY_SQL)


TITLE_PART = st.sampled_from(["1", " 2 ", "x", "", "3\t", "NULL", " NULL", "1999", "19x9", "Café", "A, B", " T "])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(TITLE_PART, min_size=0, max_size=4), min_size=1, max_size=12))
def test_title_lines_match_sql(spark, tmp_path_factory, lines):
    rows = [(n, ",".join(parts)) for n, parts in enumerate(lines, start=1)]
    folder = str(tmp_path_factory.mktemp("titles"))
    spark.createDataFrame(rows, schemas.TITLE_LINES).coalesce(1).write.parquet(
        os.path.join(folder, "title_lines.parquet")
    )
    df = spark.read.parquet(os.path.join(folder, "title_lines.parquet"))
    assert_matches(tl.title_catalogue(df), folder, tl.LOAD_TITLE_CATALOGUE_SQL)
    assert_matches(tl.title_rejects(df), folder, tl.TITLE_LINE_REJECTS_SQL)
