"""Stored tables, totals, copies and streams that follow their changes: against the
jobs that make everything anew, file by file, and over stops.  Rows that the tests
build are made up."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.plans import history, payroll, refresh
from reelcat.sources import parts, schemas, store
from reelcat.sources.catalog import load_catalog, read_batch
from tests.catalogs import NOW, catalog, frame, money
from tests.compare import spark_rows


def files(folder: str) -> dict[str, tuple[int, int]]:
    return {os.path.join(d, f): (os.stat(os.path.join(d, f)).st_mtime_ns, os.stat(os.path.join(d, f)).st_size)
            for d, _, names in os.walk(folder) for f in names}


def test_only_changed_years_are_written(spark, scratch):
    cat = catalog(spark, studio=[("Oak", None, None)], movieexec=[(1, "Ann", None, 5)],
                  movie=[("A", 1990, 90, "t", "Oak", 1), ("B", 1991, 90, "t", "Oak", 1), ("C", 1992, 90, "t", "Oak", 1),
                         ("D", 1992, 90, "t", "Oak", 1), ("E", 1993, 90, "t", "Oak", 1)], starsin=[("E", 1993, "Bo")])
    at = dt.datetime(2026, 1, 1)
    changes = frame(spark, "movie_changes", [
        (1, "delete", "B", 1991, None, None, None, None, at), (2, "insert", "F", 1999, 100, "t", "Oak", 1, at),
        (3, "update", "C", 1992, 95, "t", "Oak", 1, at), (4, "delete", "E", 1993, None, None, None, None, at)])
    found = {r.year: tuple(r)[1:] for r in refresh.refresh_movie_years(cat, changes, 1, scratch).collect()}
    assert found == {1990: (1, 1, 0), 1991: (1, 0, 1), 1992: (2, 2, 1), 1993: (1, 1, 0), 1999: (0, 1, 1)}
    first, second = (f"{scratch}/movie/{step:08d}" for step in (0, 1))
    written = {d.split("year=")[1].split("/")[0] for d in files(second) if "year=" in d and d.endswith(".parquet")}
    assert written == {"1992", "1999"}
    state = files(scratch)
    assert {r.year: tuple(r)[1:] for r in refresh.refresh_movie_years(cat, changes, 1, scratch).collect()} == found
    assert files(scratch) == state  # a rerun finds everything done
    table = parts.read_parts(spark, f"{scratch}/movie", schemas.MOVIE, "year", 1)
    assert sorted((r.title, r.length) for r in table.collect()) == [("A", 90), ("C", 95), ("D", 90), ("E", 90), ("F", 100)]
    assert parts.read_parts(spark, f"{scratch}/movie", schemas.MOVIE, "year", 0).count() == 5 and files(first)


def test_refreshed_years_are_the_table_of_the_movie_form(spark, small, scratch):
    cat, changes = load_catalog(spark, small), read_batch(spark, small, "movie_changes")
    refresh.refresh_movie_years(cat, changes, jobs.DEFAULT_SEED, scratch)
    jobs.manage_movies(spark, small)
    whole = store.read_latest(spark, f"{jobs._out(spark, 'manage_movies')}/movie", schemas.MOVIE)
    assert spark_rows(parts.read_parts(spark, f"{scratch}/movie", schemas.MOVIE, "year", 1)) == spark_rows(whole)


def test_history_is_the_same_however_changes_arrive(spark, small):
    execs, changes = load_catalog(spark, small).movieexec, read_batch(spark, small, "exec_changes")
    once = history.extend_history(history.start_history(execs), changes)
    built = history.start_history(execs)
    for part in (2, 0, 1, 1):  # the last batch comes twice
        built = history.extend_history(built, changes.filter(F.col("seq") % 3 == part))
    assert spark_rows(history.versions(built)) == spark_rows(history.versions(once))


def test_a_late_change_revives_one_that_changed_nothing(spark):
    execs = frame(spark, "movieexec", [(1, "Ann", "Rome", money(5))])
    at = [dt.datetime(2026, 1, day) for day in range(1, 4)]
    change = lambda seq, name, when: (seq, 1, name, "Rome", money(5), when)
    same = history.extend_history(history.start_history(execs), frame(spark, "exec_changes", [change(1, "Ann", at[2])]))
    assert history.versions(same).count() == 1
    late = history.extend_history(same, frame(spark, "exec_changes", [change(2, "Bea", at[1])]))
    rows = history.versions(late).orderBy("version").collect()
    assert [(r.version, r.name, r.valid_from, r.valid_to, r.seq) for r in rows] == [
        (1, "Ann", None, at[1], None), (2, "Bea", at[1], at[2], 2), (3, "Ann", at[2], None, 1)]


def split_feed(spark, source: str, folder: str, files_in_order: int) -> list[str]:
    os.makedirs(folder)
    table = duckdb.sql(f"select * from read_parquet('{source}') order by seq")
    total = len(table)
    paths = []
    for i in range(files_in_order):
        path = f"{folder}/{i}.parquet"
        low, high = total * i // files_in_order, total * (i + 1) // files_in_order
        duckdb.sql(f"copy (select * from read_parquet('{source}') order by seq limit {high - low} offset {low}) to '{path}' (format parquet)")
        paths.append(path)
    return paths


def test_payroll_stream_over_runs_equals_the_batch(spark, small, scratch):
    paths = split_feed(spark, f"{small}/payroll_changes.parquet", f"{scratch}/staged", 3)
    os.makedirs(f"{scratch}/feed")
    for path in paths:  # one file arrives per run
        os.link(path, f"{scratch}/feed/{os.path.basename(path)}")
        streamed = jobs.stream_payroll_changes(spark, small, source=f"{scratch}/feed", sink=f"{scratch}/sink")
    assert spark_rows(streamed.select(*payroll.EMPLOYEE_COLUMNS)) == spark_rows(jobs.apply_payroll_changes(spark, small))
    raises = {r.id: r.raises for r in jobs.raise_salaries(spark, small).collect()}
    assert {r.id: r.raises for r in streamed.collect() if r.id in raises} == raises
    again = jobs.stream_payroll_changes(spark, small, source=f"{scratch}/feed", sink=f"{scratch}/sink")
    assert spark_rows(again) == spark_rows(streamed)


def test_small_payroll_files_are_read_together(spark, small, scratch):
    split_feed(spark, f"{small}/payroll_changes.parquet", f"{scratch}/feed", 4)
    streamed = jobs.stream_payroll_changes(spark, small, source=f"{scratch}/feed", sink=f"{scratch}/sink")
    assert spark_rows(streamed.select(*payroll.EMPLOYEE_COLUMNS)) == spark_rows(jobs.apply_payroll_changes(spark, small))
    assert os.listdir(f"{scratch}/sink/raises") == os.listdir(f"{scratch}/sink/hires") == [f"e{0:012d}"]


def test_a_raise_waits_for_its_hire(spark, scratch):
    employees = frame(spark, "employees", [(4, "Ann", money(10), NOW)])
    employees.write.parquet(f"{scratch}/employees.parquet")
    at = dt.datetime(2026, 1, 1)
    for i, row in enumerate([(1, "raise", 5, None, money(3), at), (2, "hire", None, "Bo", money(7), at)]):
        frame(spark, "payroll_changes", [row]).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        rows = jobs.stream_payroll_changes(spark, scratch, source=f"{scratch}/feed", sink=f"{scratch}/sink").orderBy("id").collect()
        assert len(rows) == i + 1
    assert (rows[1].id, rows[1].salary, rows[1].raises) == (5, money(10), 1)


def test_a_replaced_batch_is_a_new_stream(spark, small, scratch):
    """By default a feed is the batch table, which the next day's batch replaces."""
    for name in ("moviestar", "star_batch"):
        spark.read.parquet(f"{small}/{name}.parquet").coalesce(1).write.parquet(f"{scratch}/{name}.parquet")
    first = jobs.stream_insert_stars(spark, scratch)
    assert spark_rows(jobs.stream_insert_stars(spark, scratch)) == spark_rows(first)
    batch = frame(spark, "star_batch", [(1, "Zo New", "Rome", "F", dt.date(1990, 1, 1), dt.datetime(2026, 1, 1))])
    batch.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/star_batch.parquet")
    added = jobs.stream_insert_stars(spark, scratch).filter("seq is not null")
    assert [r.name for r in added.collect()] == ["Zo New"]
    assert spark_rows(added) == spark_rows(jobs.insert_stars(spark, scratch).filter("seq is not null"))
