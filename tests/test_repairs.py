"""Repairs, constraints over the whole catalog, deletes by token, appended and
flat nested rows, and the star feed in submission order.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.plans import nested
from reelcat.session import materialize, output_root, temporary_results
from tests.catalogs import catalog
from tests.compare import duck, spark_rows

T = dt.datetime(2026, 3, 1)


def change(seq, action, title, year, length=None, studio=None, producer=None):
    return seq, action, title, year, length, None, studio, producer, T


def test_rosters_as_rows_are_those_of_the_nested_table(spark, small):
    rows = jobs.studio_roster_rows(spark, small, seed=5)
    built = jobs.build_studio_info(spark, small, seed=5).select(F.col("name").alias("studio"), F.posexplode("stars")) \
        .select("studio", (F.col("pos") + 1).alias("draw_no"), "col.*")
    assert spark_rows(rows) == spark_rows(built)


def test_appended_movies_follow_the_stored_ones(spark):
    cat = catalog(spark, studio=[("S", "x", 1), ("Other", "x", None)], movieexec=[(1, "E", "a", 1)],
                  moviestar=[("P", "x", None, None)], movie=[("Z", 2000, 90, "t", "S", 1), ("Y", 1999, 90, "t", "S", 7)])
    stored = materialize(nested.build_studio_info(cat, 3))
    assert [(m.title, m.producer) for m in stored.filter("name = 'S'").first().movies] == [("Y", "Unknown"), ("Z", "E")]
    batch = spark.createDataFrame([(2, "A", 2001, "S", None), (1, "B", 2002, "S", 1), (3, "C", 2002, None, 1)],
                                  "seq long, title string, year int, studioname string, producerno long")
    grown = materialize(nested.append_studio_movies(stored, cat, batch, 3))
    rows = {r.name: r for r in grown.collect()}
    assert (rows["S"].appended, rows["Other"].appended, rows["Other"].movies) == (2, 0, [])
    assert rows["S"].movies[:2] == stored.filter("name = 'S'").first().movies
    assert [(m.title, m.producer) for m in rows["S"].movies[2:]] == [("B", "E"), ("A", "Unknown")]
    again = nested.append_studio_movies(grown.drop("appended"), cat, batch, 3)
    assert again.agg(F.sum("appended")).first()[0] == 0


def test_star_feed_in_parts_equals_the_whole(spark, small, scratch):
    whole = spark_rows(jobs.star_feed_by_submission(spark, small, sink=f"{scratch}/whole"))
    batch = spark.read.parquet(f"{small}/star_batch.parquet")
    middle = batch.approxQuantile("seq", [0.5], 0.0)[0]
    for condition in (f"seq <= {middle}", f"seq > {middle}"):
        batch.filter(condition).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        parts = jobs.star_feed_by_submission(spark, small, source=f"{scratch}/feed", sink=f"{scratch}/parts")
    assert spark_rows(parts) == whole


def test_bound_values_are_only_data(spark, small):
    assert jobs.star_movies_in_years(spark, small).count() > 0
    for star in ("x' OR '1'='1", "%", None):
        assert jobs.star_movies_in_years(spark, small, star=star).count() == 0


@pytest.mark.parametrize("job, sql", [
    ("most_prolific_producer", "select producerno, count(*) as n from movie where producerno is not null group by 1 qualify n = max(n) over ()"),
    ("least_busy_studio", "select studioname, count(*) as n from movie join studio on name = studioname group by 1 qualify n = min(n) over ()"),
    ("youngest_star_gender", "select birthdate, gender from moviestar where birthdate = (select max(birthdate) from moviestar)")])
def test_picks_are_among_the_tied(spark, medium, job, sql):
    found = getattr(jobs, job)(spark, medium).collect()
    assert len(found) == 1 and tuple(found[0]) in duck(medium).execute(sql).fetchall()


def test_jobs_leave_no_intermediate_tables(spark, small):
    folder = f"{output_root(spark)}/_intermediate"
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert jobs.manage_movies(spark, small).count() > 0
    assert set(os.listdir(folder)) == before
    with temporary_results(spark):
        assert materialize(spark.range(3)).count() == 3
    assert set(os.listdir(folder)) == before
