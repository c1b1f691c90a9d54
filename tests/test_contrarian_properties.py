"""Random small rating histories, dense with ties, against the SQL definition.

The histories are generated for the test: few users, movies, dates and
load times, so equal averages, equal years, shared titles, repeated rows,
re-ratings, missing dates, out-of-range stars and uncatalogued movies are
common.
"""

import datetime as dt
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marquee import schemas
from marquee.operators.current import CURRENT_RATINGS_SQL
from marquee.plans import contrarian as con
from tests.oracle import assert_matches

DATES = [None, dt.date(2005, 1, 1), dt.date(2005, 1, 2), dt.date(2005, 3, 1)]
LOADS = [dt.datetime(2005, 3, 2), dt.datetime(2005, 3, 3)]

rating_rows = st.lists(
    st.tuples(
        st.integers(1, 9),
        st.integers(1, 7),
        st.integers(0, 6),
        st.sampled_from(DATES),
        st.sampled_from(LOADS),
    ),
    min_size=5,
    max_size=80,
)
title_rows = st.lists(
    st.tuples(
        st.integers(1, 7),
        st.sampled_from([None, 1999, 2004, 2005]),
        st.sampled_from(["Amber Road", "amber road", "Attic Reels", "Zed", "1984"]),
    ),
    min_size=1,
    max_size=7,
    unique_by=lambda r: r[0],
)
params = st.tuples(st.integers(1, 4), st.integers(1, 3), st.integers(1, 4))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ratings=rating_rows, titles=title_rows, rmu=params)
def test_report_matches_sql(spark, tmp_path_factory, ratings, titles, rmu):
    r, m, u = rmu
    folder = str(tmp_path_factory.mktemp("history"))
    spark.createDataFrame(ratings, schemas.MOVIE_RATINGS).coalesce(1).write.parquet(
        os.path.join(folder, "movie_ratings.parquet")
    )
    spark.createDataFrame(titles, schemas.MOVIE_TITLES).coalesce(1).write.parquet(
        os.path.join(folder, "movie_titles.parquet")
    )
    history = spark.read.parquet(os.path.join(folder, "movie_ratings.parquet")).repartition(3)
    catalogue = spark.read.parquet(os.path.join(folder, "movie_titles.parquet"))
    stages = con.contrarian_stages(history, catalogue, r, m, u)
    ctes = f"WITH {CURRENT_RATINGS_SQL},{con.contrarian_ctes(r, m, u)}\n"
    assert_matches(
        stages["favourites"].select(*con.REPORT_COLUMNS),
        folder,
        ctes + "SELECT user_id, title, release_year, rating_date FROM favourites",
    )
    assert_matches(
        stages["top_movies"], folder,
        ctes + "SELECT rank_no, movie_id, title, release_year, avg_rating, n_ratings FROM top_movies",
    )
    assert_matches(
        stages["contrarians"], folder, ctes + "SELECT rank_no, user_id, avg_rating FROM contrarians"
    )
    assert_matches(
        stages["candidates"], folder,
        ctes + "SELECT user_id, movie_id, rating, title, release_year, rating_date FROM candidates",
    )
