"""Generic operators on small inputs built by the tests, checked against
worked examples and brute force.  Titles
and names are made up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from reelcat.functions.text import (MARK_CLOSE, MARK_OPEN, format_cents, format_whole, highlight,
                                    movie_key, movie_key_title, movie_key_year)
from reelcat.operators.filters import contains_text, like_substring
from reelcat.operators.joins import count_later, join_keywords, lookup_default
from reelcat.operators.windows import number_in_group, number_rows, number_runs
from reelcat.plans.portfolio import NONE_MARK, align_list


def test_runs_go_on_over_segments(spark):
    rng = random.Random(3)
    rows = [(g, year, place, rng.choice(["oak", "elm", None]) if g else "oak")
            for g in range(3) for year in range(1990, 1996) for place in range(rng.randrange(5))]
    df = spark.createDataFrame(rows, "g int, year int, place int, v string").repartition(5)
    found = number_runs(df, ["g"], "year", ["place"], "v").orderBy("g", "year", "place").collect()
    want = [(*row, run) for _, group in itertools.groupby(rows, lambda r: r[0])
            for run, (_, same) in enumerate(itertools.groupby(group, lambda r: r[3]), 1) for row in same]
    assert [tuple(r) for r in found] == want
    whole = number_runs(df, ["g"], None, ["year", "place"], "v").orderBy("g", "year", "place").collect()
    assert [tuple(r) for r in whole] == want


def test_align_lists_pads_repeats_and_marks_empty(spark):
    df = spark.createDataFrame([(["oak"], ["red", "blue"], [], ["a", "b", "c"])],
                               "one array<string>, two array<string>, none array<string>, all array<string>")
    row = df.select(*[align_list(F.col(c), F.lit(3)).alias(c) for c in df.columns]).first()
    assert row.asDict() == {"one": ["oak"] * 3, "two": ["red", "blue", ""], "none": [NONE_MARK] * 3, "all": ["a", "b", "c"]}


def test_substring_search_is_literal(spark):
    titles = ["The Baker's Dozen", "Half_off 50%", "Half off 50 cents", "Bakers", "Half-off 50%"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")

    def hits(needle):
        return sorted(r.title for r in df.filter(contains_text("title", needle, False)).collect())

    assert hits("baker's") == ["The Baker's Dozen"]
    assert hits("f_off 50%") == ["Half_off 50%"]


def test_like_pattern_keeps_wildcards_and_literal_backslash(spark):
    df = spark.createDataFrame([("Star Wars",), ("Stir Crazy",), ("Back\\Slash",), ("star",)],
                               "title string")
    got = sorted(r.title for r in df.filter(like_substring("title", "St_r")).collect())
    assert got == ["Star Wars", "Stir Crazy"]
    got = [r.title for r in df.filter(like_substring("title", "k\\S")).collect()]
    assert got == ["Back\\Slash"]


def test_highlight_all_ignores_case_and_keeps_it(spark):
    df = spark.createDataFrame([("A Star is Born",), ("Star Wars",), ("STAR star",)], "t string")
    got = [r.m for r in df.select(highlight("t", "star", False).alias("m")).collect()]

    def mark(text):
        return MARK_OPEN + text + MARK_CLOSE

    assert got == [f"A {mark('Star')} is Born", f"{mark('Star')} Wars",
                   f"{mark('STAR')} {mark('star')}"]


def test_highlight_first_is_case_sensitive(spark):
    df = spark.createDataFrame([("Star Star",), ("star",), ("Lone Star",)], "t string")
    got = [r.m for r in df.select(highlight("t", "Star", True).alias("m")).collect()]
    assert got == [MARK_OPEN + "Star" + MARK_CLOSE + " Star", "star",
                   "Lone " + MARK_OPEN + "Star" + MARK_CLOSE]


def test_highlight_quotes_regex_characters(spark):
    df = spark.createDataFrame([("a.b(c)*d$e\\f",)], "t string")
    got = df.select(highlight("t", "(C)*D$", False).alias("m")).first().m
    assert got == "a.b" + MARK_OPEN + "(c)*d$" + MARK_CLOSE + "e\\f"


def test_money_formats(spark):
    values = ["50000000", "0.5", "1234.565", "-2.5", None]
    df = spark.createDataFrame([(None if v is None else decimal.Decimal(v),) for v in values],
                               "x decimal(18,3)")
    rows = df.select(format_whole("x").alias("w"), format_cents("x").alias("c")).collect()
    assert [r.w for r in rows] == ["50,000,000", "1", "1,235", "-3", None]
    assert [r.c for r in rows] == ["50,000,000.00", ".50", "1,234.57", "-2.50", None]


def test_movie_key_splits_at_last_bar(spark):
    df = spark.createDataFrame([("Either|Or", 1999)], "title string, year int")
    row = df.select(movie_key("title", "year").alias("k")).select(
        "k", movie_key_title("k").alias("t"), movie_key_year("k").alias("y")).first()
    assert (row.k, row.t, row.y) == ("Either|Or|1999", "Either|Or", 1999)


def test_numbering_equals_global_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1900, 1910), rng.choice(["a", "b", None]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "y int, t string, id int")
    order = [F.col("y"), F.col("t").asc_nulls_last(), F.col("id")]
    got = number_rows(df, order, "pos").select("id", "pos")
    want = df.withColumn("pos", F.row_number().over(Window.orderBy(*order))).select("id", "pos")
    assert sorted(got.collect()) == sorted(want.collect())


def test_split_numbering_equals_grouped_row_number(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, 2, 2]), rng.randint(0, 50000), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, k int, id int")
    order = [F.col("k"), F.col("id")]
    got = number_in_group(df, ["g"], order, "n")
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())


def test_count_later_matches_brute_force(spark):
    rng = random.Random(7)
    genders = ["male", "female", "F", None]
    stars = [(dt.date(1950, 1, 1) + dt.timedelta(days=rng.randint(0, 40)), rng.choice(genders))
             for _ in range(120)] + [(None, "male")]
    ref = spark.createDataFrame(stars, "birthdate date, gender string")
    probes = spark.createDataFrame([(dt.date(1949, 12, 1),), (dt.date(1950, 1, 20),),
                                    (dt.date(1999, 1, 1),)], "birthdate date")
    got = {r.birthdate: (r.later, r.top_count, r.top_groups)
           for r in count_later(ref, "birthdate", "gender", probes, "birthdate").collect()}
    dates = {d for d, _ in stars if d is not None} | {r.birthdate for r in probes.collect()}
    for d in dates:
        later = Counter(g for b, g in stars if b is not None and b > d)
        top = max(later.values(), default=0)
        tops = sorted((g for g, n in later.items() if n == top and top > 0),
                      key=lambda g: (g is None, g or ""))
        assert got[d] == (sum(later.values()), top, tops), d


def test_lookup_default_keeps_matched_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    dim = spark.createDataFrame([(1, "Ann"), (2, None)], "id bigint, name string")
    got = dict(lookup_default(df, dim, ("k", "id"), "name", "who").select("k", "who").collect())
    assert got == {1: "Ann", 2: None, None: "Unknown"}


def _greedy(loads: dict, n: int, priority) -> list:
    """One item at a time: the bin with the fewest items, ties by priority."""
    loads = dict(loads)
    out = []
    for _ in range(n):
        best = min(loads, key=lambda s: (loads[s], priority[(s, loads[s])], s))
        out.append(best)
        loads[best] += 1
    return out


def test_a_long_keyword_list_finds_what_a_short_one_does(spark):
    rng = random.Random(4)
    texts = [(i, "".join(rng.choices("abcA é%_", k=rng.randrange(12)))) for i in range(200)] + [(900, None)]
    words = [(i, "".join(rng.choices("abcB é%_", k=rng.randrange(5)))) for i in range(150)] + [(900, None)]
    df, keywords = spark.createDataFrame(texts, "id int, address string"), spark.createDataFrame(words, "no int, word string")
    found = Counter(tuple(r) for r in join_keywords(df, "address", keywords, "word").select("id", "no").collect())
    assert found == Counter((i, n) for i, t in texts for n, w in words if None not in (t, w) and w.lower() in t.lower())
    assert join_keywords(df, "address", keywords, "word").columns == ["id", "address", "no", "word"]


def test_lookup_of_a_repeated_key_fails(spark):
    df = spark.createDataFrame([(1,), (3,)], "k int")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")], "id int, name string")
    assert dict(lookup_default(df, dim, ("k", "id"), "name", "who").select("k", "who").collect()) == {1: "a", 3: "Unknown"}
    with pytest.raises(Exception, match="several rows with the value 2"):
        lookup_default(spark.createDataFrame([(2,)], "k int"), dim, ("k", "id"), "name", "who").collect()


def test_count_later_takes_any_number_of_groups(spark):
    ref = spark.range(20_000).selectExpr("date_add(date'1990-01-01', cast(id % 50 as int)) as d", "concat('g', id % 10007) as g")
    rows = {r.d.isoformat(): r for r in count_later(ref, "d", "g").collect()}
    last, before = rows["1990-02-19"], rows["1990-02-18"]
    assert (last.later, last.top_count, last.top_groups) == (0, 0, [])
    assert (before.later, before.top_count) == (400, 1) and len(before.top_groups) == 400
