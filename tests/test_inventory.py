"""Smaller operators: sorting with NULL placement, label/value rows, nested
appends, random strings, bound SQL and the star-plays view (all input rows
are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from reelcat.functions.draws import random_string
from reelcat.operators.changes import append_nested
from reelcat.operators.sorting import label_value_rows, sort_rows
from reelcat.plans.sql_functions import MOVIES_BY_PATTERN, bound_query
from tests.catalogs import catalog


def test_sort_rows_places_nulls_last_ascending_first_descending(spark):
    df = spark.createDataFrame([(1, None), (2, "b"), (3, "a")], "id int, v string")
    assert [r.id for r in sort_rows(df, "v").collect()] == [3, 2, 1]
    assert [r.id for r in sort_rows(df, ("v", "desc")).collect()] == [1, 2, 3]
    assert [r.id for r in sort_rows(df, (2, "desc")).collect()] == [1, 2, 3]


def test_label_value_rows(spark):
    df = spark.createDataFrame([(7, "Lot 1", None)], "id int, address string, worth decimal(10,2)")
    rows = label_value_rows(df, ["id"], {"address": "Address", "worth": "Worth"}).collect()
    assert [(r.id, r.ord, r.label, r.value) for r in rows] == [(7, 1, "Address", "Lot 1"),
                                                               (7, 2, "Worth", None)]


def test_append_nested_keeps_parents_and_orders_children(spark):
    parents = spark.createDataFrame([("A", []), ("B", [("old", 1)])],
                                    "name string, items array<struct<t:string,n:int>>")
    children = spark.createDataFrame([("B", "z", 3), ("B", "y", 2), ("C", "x", 1)],
                                     "owner string, t string, n int")
    out = append_nested(parents, children, ("name", "owner"), "items",
                        F.struct(F.col("t"), F.col("n")), [F.col("n")])
    got = {r.name: [tuple(x) for x in r.items] for r in out.collect()}
    assert got == {"A": [], "B": [("old", 1), ("y", 2), ("z", 3)]}


def test_random_string_alphabet_length_and_repeatability(spark):
    df = spark.range(50)
    a = [r.s for r in df.select(random_string("x", 6, 1, "t", "id").alias("s")).collect()]
    b = [r.s for r in df.select(random_string("x", 6, 1, "t", "id").alias("s")).collect()]
    assert a == b and all(len(s) == 6 and s.isalnum() and s == s.upper() for s in a)
    letters = df.select(random_string("a", 8, 2, "t", "id").alias("s")).collect()
    assert all(s.s.isalpha() for s in letters)
    assert len(set(a)) > 45


def test_bound_query_keeps_wildcards_and_quotes_as_data(spark):
    movies = spark.createDataFrame(
        [("O'Brien 100%", 2000, 90, "t", "S", None), ("O'Brien 1000", 2000, 90, "t", "S", None)],
        "title string, year int, length int, incolor string, studioname string, producerno bigint")
    movies.createOrReplaceTempView("movie")
    got = bound_query(spark, MOVIES_BY_PATTERN, {"studio": "S", "pattern": "O'Brien 100!%"}).collect()
    assert [r.title for r in got] == ["O'Brien 100%"]
