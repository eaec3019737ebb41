"""Table changes, filters and frequency picks on small rows built by the
tests (names and amounts are made up)."""

from __future__ import annotations

import datetime as dt
import decimal

from reelcat.operators.aggregates import (global_stats, group_count, least_frequent, most_frequent,
                                          value_at_max)
from reelcat.operators.changes import (delete_by_keys, increment_by_key, insert_rows, key_found,
                                       stamp_rows, update_by_key)
from reelcat.operators.filters import filter_null, filter_optional, filter_range

D = decimal.Decimal


def test_insert_rows_fills_constants_and_missing_columns(spark):
    table = spark.createDataFrame([("A", 2000, "f")], "title string, year int, incolor string")
    rows = spark.createDataFrame([("B", 2001)], "title string, year int")
    got = sorted(tuple(r) for r in insert_rows(table, rows, {"incolor": "t"}).collect())
    assert got == [("A", 2000, "f"), ("B", 2001, "t")]
    got = sorted(tuple(r) for r in insert_rows(table, rows).collect())
    assert got == [("A", 2000, "f"), ("B", 2001, None)]


def test_update_writes_null_and_leaves_other_rows(spark):
    table = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, s string, n int")
    changes = spark.createDataFrame([(1, None, 11)], "k int, s string, n int")
    got = sorted(tuple(r) for r in update_by_key(table, changes, ["k"], ["s", "n"]).collect())
    assert got == [(1, None, 11), (2, "b", 20)]


def test_delete_and_found_flags(spark):
    table = spark.createDataFrame([("A", 1), ("B", 2)], "t string, y int")
    keys = spark.createDataFrame([("A", 1), ("Z", 9)], "t string, y int")
    assert [tuple(r) for r in delete_by_keys(table, keys, ["t", "y"]).collect()] == [("B", 2)]
    found = {(r.t, r.y): r.found for r in key_found(keys, table, ["t", "y"]).collect()}
    assert found == {("A", 1): True, ("Z", 9): False}


def test_increment_sums_deltas_and_propagates_null(spark):
    table = spark.createDataFrame([(1, D("100.00")), (2, D("50.00")), (3, None), (4, D("1.00"))],
                                  "id bigint, salary decimal(18,2)")
    deltas = spark.createDataFrame([(1, D("10.00")), (1, D("-5.00")), (2, None), (3, D("1.00")),
                                    (9, D("7.00")), (None, D("1.00"))], "id bigint, amount decimal(18,2)")
    got = {r.id: (r.salary, r.changes)
           for r in increment_by_key(table, deltas, "id", "salary", "amount").collect()}
    assert got == {1: (D("105.00"), 2), 2: (None, 1), 3: (None, 1), 4: (D("1.00"), 0)}


def test_stamp_rows_continues_ids(spark):
    table = spark.createDataFrame([(7,), (3,)], "id bigint")
    batch = spark.createDataFrame([(30, "x"), (10, "y")], "seq bigint, name string")
    now = dt.datetime(2026, 12, 31)
    got = sorted((r.seq, r.id, r.created) for r in
                 stamp_rows(batch, table, "id", "seq", "created", now).collect())
    assert got == [(10, 8, now), (30, 9, now)]
    empty = spark.createDataFrame([], "id bigint")
    assert [r.id for r in stamp_rows(batch, empty, "id", "seq").orderBy("seq").collect()] == [1, 2]


def test_filters_treat_blank_criteria_as_absent(spark):
    df = spark.createDataFrame([(1, 0, None), (2, 5, "x"), (3, None, "y")], "id int, n int, s string")
    assert sorted(r.id for r in filter_optional(df, n=None, s="").collect()) == [1, 2, 3]
    assert [r.id for r in filter_optional(df, n=0).collect()] == [1]
    assert [r.id for r in filter_range(df, "n", 0, None).collect()] == [1, 2]
    assert [r.id for r in filter_range(df, "n", None, 4).collect()] == [1]
    assert [r.id for r in filter_null(df, "s", keep_null=True).collect()] == [1]


def test_frequency_picks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,), (None,), ("c",)], "v string")
    assert most_frequent(df, "v", 1).first().v == "a"
    assert most_frequent(df, "v", 1, keep_null=True).first().v is None
    assert least_frequent(df, "v", 1).first().v in {"b", "c"}
    ties = {least_frequent(df, "v", s).first().v for s in range(20)}
    assert ties == {"b", "c"}


def test_value_at_max_keeps_null_value(spark):
    df = spark.createDataFrame([("x", dt.date(2000, 1, 1), None), ("y", dt.date(1990, 1, 1), "male"),
                                ("z", None, "female")], "name string, bd date, gender string")
    row = value_at_max(df, "gender", "bd", "name", 1).first()
    assert (row.bd, row.gender) == (dt.date(2000, 1, 1), None)
    assert value_at_max(df.filter("bd is null"), "gender", "bd", "name", 1).count() == 0


def test_group_count_and_stats(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", 3)], "g string, x int")
    got = {r.g: r.cnt for r in group_count(df, ["g"], col="x", min_count=1).collect()}
    assert got == {"a": 1, "b": 1}
    s = global_stats(df, "x").first()
    assert (s.rows, s.known, s.sum, s.avg, s.max) == (3, 2, 4, 2.0, 3)
