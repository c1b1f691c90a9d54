"""Report CSV format, per-movie export round trip and in-place upserts.

Rows below are made up for these tests.
"""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators.current import current_ratings
from marquee.operators.upsert import read_bucketed, write_bucketed
from marquee.plans import delivery
from marquee.sources import rating_files as rf
from marquee.sources import rating_table


def _table_files(path):
    return {os.path.relpath(p, path): os.stat(p).st_mtime_ns for p in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True)}


def test_rating_delivery_rewrites_its_own_shelves_only(spark, scratch):
    day, load = dt.date(2004, 1, 1), dt.datetime(2004, 1, 2)
    small = [(u, m, 3, day, load) for m in range(1, 31) for u in range(10)]
    large = [(u, m, 4, day, load) for m in (98, 99) for u in range(100, 260)]
    history = spark.createDataFrame(small + large, schemas.MOVIE_RATINGS)
    path = os.path.join(scratch, "history")
    rating_table.create_rating_table(history, path, shelf_rows=40)
    before = _table_files(path)
    shelf_of = {name: name.split("/")[0].removeprefix("shelf=") for name in before}
    assert sum(s.startswith("movie_98_4_") for s in shelf_of.values()) == 4
    assert 1 < sum(s.startswith("shared_8_") for s in shelf_of.values()) <= 8
    texts = {10: ["10:", "1,1,2005-03-01", "777,2,2005-03-02"], 99: ["99:", "100,5,2005-03-01"]}
    lines = spark.createDataFrame(
        [(f"d/mv_{m}.txt", i, text) for m, rows in texts.items() for i, text in enumerate(rows, start=1)], schemas.RATING_LINES)
    files = spark.createDataFrame([(f"d/mv_{m}.txt", 40, dt.datetime(2006, 1, 2)) for m in texts], schemas.DELIVERY_FILES)
    touched = delivery.apply_rating_delivery(spark, path, lines, files)
    assert [t.rsplit("_", 1)[0] for t in touched] == ["movie_99_4", "shared_8"]
    after = _table_files(path)
    assert {shelf_of[name] for name in before if after.get(name) != before[name]} == set(touched)
    assert len(after) == len(before)
    expected = current_ratings(history.unionByName(delivery.rf.delivery_ratings(lines, files)))
    assert sorted(rating_table.read_rating_table(spark, path).collect()) == sorted(expected.collect())
    delivery.apply_rating_delivery(spark, path, lines, files)
    assert sorted(rating_table.read_rating_table(spark, path).collect()) == sorted(expected.collect())
    assert delivery.apply_rating_delivery(spark, path, lines.where("line_no = 1"), files) == []


def test_growing_table_is_laid_out_anew(spark, scratch):
    """Batches of one movie that outgrows its shared shelf, and a table that was cut off while it was written."""
    root, batches = os.path.join(scratch, "growing"), []
    os.makedirs(os.path.join(root, "000009-unfinished", "shelf=shared_3_0"))
    for i in range(4):
        rows = [(u, m, (u + i) % 5 + 1, dt.date(2005, 1, 1 + i), dt.datetime(2005, 2, 1 + i)) for u in range(i * 20, i * 20 + 40) for m in (1, 2)]
        batches.append(spark.createDataFrame(rows[:60] if i == 0 else rows, schemas.MOVIE_RATINGS))
        current = rating_table.merge_into_growing_table(spark, root, batches[-1], shelf_rows=30)
        pool = batches[0]
        for batch in batches[1:]:
            pool = pool.unionByName(batch)
        assert sorted(current.collect()) == sorted(current_ratings(pool).collect())
    complete = glob.glob(os.path.join(root, "*", "_SUCCESS"))
    assert len(complete) >= 1
    assert rating_table.merge_into_growing_table(spark, os.path.join(scratch, "none"), batches[0].limit(0)).count() == 0


def test_large_batch_never_fills_one_shelf(spark, scratch):
    """A first small batch leaves one shelf; a later one of many movies must not be written to it whole."""
    row = lambda u, m: (u, m, u % 5 + 1, dt.date(2005, 1, 1), dt.datetime(2005, 2, 1))
    first = spark.createDataFrame([row(u, 1) for u in range(10)], schemas.MOVIE_RATINGS)
    later = spark.createDataFrame([row(u, m) for u in range(10) for m in range(1, 61)], schemas.MOVIE_RATINGS)
    root = os.path.join(scratch, "growing")
    rating_table.merge_into_growing_table(spark, root, first, shelf_rows=100)
    current = rating_table.merge_into_growing_table(spark, root, later, shelf_rows=100)
    assert sorted(current.collect()) == sorted(later.collect())
    sizes = [n for (n,) in spark.read.parquet(max(glob.glob(os.path.join(root, "*")))).groupBy(F.input_file_name()).count().select("count").collect()]
    assert len(sizes) > 3 and max(sizes) <= 200


def test_upsert_refuses_another_bucket_count(spark, scratch):
    path = os.path.join(scratch, "titles")
    write_bucketed(spark.createDataFrame([(i, 2000, "x") for i in range(40)], schemas.MOVIE_TITLES), path, ["movie_id"], 4)
    lines = spark.createDataFrame([(i, f"{i},2001,y") for i in range(1, 40)], schemas.TITLE_LINES)
    with pytest.raises(ValueError, match="buckets"):
        delivery.apply_title_delivery(spark, path, lines, n_buckets=5)


def test_title_delivery_upsert(spark, scratch):
    catalogue = spark.createDataFrame(
        [(1, 2001, "Harbor Lights"), (2, 2003, "Winter Orchard"), (3, 1999, "Amber Road")],
        schemas.MOVIE_TITLES,
    )
    path = os.path.join(scratch, "titles")
    write_bucketed(catalogue, path, ["movie_id"], 4)
    delivered = spark.createDataFrame(
        [(1, "2,NULL,Winter Orchard"), (2, "4,2006,New Release"), (3, "1,2001,Harbour Lights")],
        schemas.TITLE_LINES,
    )
    delivery.apply_title_delivery(spark, path, delivered, n_buckets=4)
    delivery.apply_title_delivery(spark, path, delivered, n_buckets=4)
    got = sorted(tuple(r) for r in read_bucketed(spark, path).select("movie_id", "release_year", "title").collect())
    assert got == [
        (1, 2001, "Harbour Lights"),
        (2, None, "Winter Orchard"),
        (3, 1999, "Amber Road"),
        (4, 2006, "New Release"),
    ]
