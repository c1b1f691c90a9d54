"""Streaming jobs over small landing folders written by the tests (rows made up for the tests)."""

import datetime as dt
import os

from marquee import schemas
from marquee.streaming import ratings as srat
from marquee.streaming.runner import finish, rating_stream

EPOCH = dt.date(1970, 1, 1)


def _land(spark, folder, batches):
    """Write each batch of rows as its own file, in order."""
    for rows in batches:
        spark.createDataFrame(rows, schemas.MOVIE_RATINGS).coalesce(1).write.mode("append").parquet(folder)


def _row(user, movie, stars, day):
    return (user, movie, stars, day, dt.datetime.combine(day, dt.time(12)) + dt.timedelta(days=1))


def _week(day):
    start = EPOCH + dt.timedelta(days=((day - EPOCH).days // 7) * 7)
    return start, start + dt.timedelta(days=7)


def test_late_rows_are_dropped_after_the_allowance(spark, scratch):
    march = [_row(u, 1, 4, dt.date(2005, 3, 2)) for u in range(1, 4)]
    june = [_row(9, 1, 2, dt.date(2005, 6, 1))]
    june_more = [_row(11, 1, 4, dt.date(2005, 6, 3))]
    late = [_row(7, 1, 5, dt.date(2005, 3, 2)), _row(8, 2, 3, dt.date(2005, 6, 5))]
    september = [_row(10, 3, 3, dt.date(2005, 9, 1))]
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, [march, june, june_more, late, september])
    out = os.path.join(scratch, "weeks")
    finish(srat.start_late_windows(rating_stream(spark, landing, 1), out, os.path.join(scratch, "ck")))
    got = sorted((r.week_start, r.week_end, r.n_rows, r.avg_rating) for r in spark.read.parquet(out).collect())
    march_week = _week(dt.date(2005, 3, 2))
    june_1_week, june_3_week = _week(dt.date(2005, 6, 1)), _week(dt.date(2005, 6, 3))
    assert june_1_week != june_3_week
    # The late March row arrives once the watermark (newest date minus 28
    # days) has passed its week, so it is dropped; the September week is
    # still open when the input ends and is not emitted.
    assert got == [
        (march_week[0], march_week[1], 3, 4.0),
        (june_1_week[0], june_1_week[1], 1, 2.0),
        (june_3_week[0], june_3_week[1], 2, 3.5),
    ]


def test_daily_counts_take_late_rows(spark, scratch):
    day = dt.date(2005, 4, 1)
    first = [_row(1, 1, 2, day), _row(2, 1, 4, day)]
    again = [_row(1, 1, 2, day), _row(3, 2, 5, dt.date(2005, 4, 2)), (4, 2, 3, None, dt.datetime(2005, 4, 3))]
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, [first, again])
    out = os.path.join(scratch, "daily")
    ck = os.path.join(scratch, "ck")
    finish(srat.start_daily_counts(rating_stream(spark, landing, 1), out, ck, once=True))
    finish(srat.start_daily_counts(rating_stream(spark, landing, 1), out, ck))
    got = sorted(tuple(r) for r in srat.read_daily_counts(spark, out).collect())
    assert got == [(day, 3, 8 / 3), (dt.date(2005, 4, 2), 1, 5.0)]


def test_top_movies_follow_current_ratings_in_any_arrival_order(spark, scratch):
    """A newer re-rating replaces an older one; an older one arriving later does not."""
    from marquee.streaming import top_movies

    day = dt.date
    titles = spark.createDataFrame(
        [(1, 2001, "Harbor Lights"), (2, 2003, "Winter Orchard"), (3, 1999, "Amber Road")],
        schemas.MOVIE_TITLES,
    )
    first = [_row(10, 1, 5, day(2005, 1, 1)), _row(11, 1, 5, day(2005, 1, 1)),
             _row(10, 2, 3, day(2005, 1, 1)), _row(11, 2, 3, day(2005, 1, 1)),
             _row(10, 3, 4, day(2005, 1, 1))]
    # User 10 re-rates movie 1 later (1 star); user 11's older re-rating of
    # movie 1 arrives late and must not replace the newer 5 stars.
    second = [_row(10, 1, 1, day(2005, 2, 1)), _row(11, 1, 2, day(2004, 12, 1)),
              _row(12, 3, 4, day(2005, 2, 1)), (13, 3, 4, None, dt.datetime(2005, 3, 1))]
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, [first, second])
    out = os.path.join(scratch, "out")
    ck = os.path.join(scratch, "ck")
    finish(top_movies.start_top_movies(rating_stream(spark, landing, 1), titles, out, ck, 2, 2, once=True))
    finish(top_movies.start_top_movies(rating_stream(spark, landing, 1), titles, out, ck, 2, 2))
    got = [(r.rank_no, r.movie_id, r.n_ratings, r.avg_rating) for r in
           spark.read.parquet(os.path.join(out, "top_movies")).orderBy("rank_no").collect()]
    assert got == [(1, 3, 3, 4.0), (2, 2, 2, 3.0)]


def test_repeats_are_found_in_the_output_itself(spark, scratch):
    day, stored_at = dt.date(2005, 4, 1), dt.datetime(2004, 2, 3)
    old, undated, new, newest = _row(1, 1, 2, day), (2, 1, 3, None, stored_at), _row(1, 1, 3, day), _row(4, 1, 3, dt.date(2006, 1, 1))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "distinct")
    _land(spark, landing, [[old, old, undated], [new, old], [newest], [undated, new, newest]])
    first = srat.start_dedupe(rating_stream(spark, landing, 1), out, os.path.join(scratch, "ck"), once=True)
    finish(first)
    rest = srat.start_dedupe(rating_stream(spark, landing, 1), out, os.path.join(scratch, "ck"))
    finish(rest)
    assert not any(p["stateOperators"] for q in (first, rest) for p in q.recentProgress)
    # A lost checkpoint replays every batch; all rows are there already.
    finish(srat.start_dedupe(rating_stream(spark, landing, 2), out, os.path.join(scratch, "new-ck")))
    assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(
        map(str, spark.createDataFrame([old, undated, new, newest], schemas.MOVIE_RATINGS).collect()))
