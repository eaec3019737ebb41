"""Chains of shared movies, titles within titles, masked names and suggested names,
against plain versions.  All names are made up."""

from __future__ import annotations

import collections
import random
import re

from pyspark.sql import functions as F

from reelcat.functions.text import col_of
from reelcat.plans import careers, masking, suggestions, titles
from reelcat.sources.catalog import load_catalog
from tests.catalogs import NOW, catalog, frame
from tests.compare import spark_rows


def chains(stars: list[str], credits: list[tuple], start: str) -> dict[str, tuple]:
    casts = collections.defaultdict(set)
    for title, year, star in credits:
        if star in stars:
            casts[title, year].add(star)
    found, near = {start: (0, None, None, None)}, {start}
    while near:
        ways = collections.defaultdict(list)
        for (title, year), cast in casts.items():
            for one in cast & near:
                for other in cast - found.keys():
                    ways[other].append((one, year, title))
        steps = max(f[0] for f in found.values()) + 1
        near = set(ways)
        found |= {star: (steps, min(w)[0], min(w)[2], min(w)[1]) for star, w in ways.items()}
    return {s: found.get(s, (None,) * 4) for s in stars}


def test_chains_are_the_shortest(spark, monkeypatch):
    monkeypatch.setattr(careers, "STEPS_APART", 3)
    rng = random.Random(5)
    stars = [f"S{i:02}" for i in range(40)]
    credits = [(f"M{rng.randrange(9)}", 1990 + rng.randrange(2), rng.choice(stars[:25])) for _ in range(30)]
    credits += [(f"Line {i}", 2000, s) for i in range(25, 35) for s in (stars[i], stars[i + 1])]  # a long chain
    credits += [("Line 0", 2000, stars[25]), ("Line 0", 2000, credits[0][2]), credits[0], ("M1", 1990, "nobody known")]
    cat = catalog(spark, moviestar=[(s, None, None, None) for s in stars], starsin=credits)
    first = min(s for *_, s in credits if s in stars)
    for start in (None, stars[30], stars[39]):
        found = {r.name: tuple(r)[1:] for r in careers.star_separation(cat, start).collect()}
        assert found == chains(stars, credits, start or first)


def test_no_credits_no_chains(spark):
    cat = catalog(spark, moviestar=[("Ann", None, None, None)])
    assert [tuple(r) for r in careers.star_separation(cat).collect()] == [("Ann", None, None, None, None)]


def test_a_title_within_a_title_stands_alone(spark):
    made = ["Night Train", "night train 2", " NIGHT TRAINS", "The Night Train", "Night", "Train!", "Train", "100% Night", "100%", "%",
            "밤 기차", "기차", "기차역", "", "Night Train", "A-Night-Train-B", "-Night", "\\ Night_"]
    movie = spark.createDataFrame([(t, 1990 + i) for i, t in enumerate(made)], "title string, year int")
    found = {(r.base_title, r.title) for r in titles.title_series(movie).collect()}
    names = {t.strip().upper() for t in made} - {""}
    want = {(a, b) for a in names for b in names if a != b and re.search(rf"(?<![^\W_]){re.escape(a)}(?![^\W_])", b)}
    assert found == want and ("NIGHT TRAIN", "NIGHT TRAIN 2") in found


def test_masked_names_are_distinct_even_if_drawn_twice(spark, small):
    cat = load_catalog(spark, small)
    names, masked = masking.mask_catalog(cat, 7, words=(1, 1))  # 1,872 masks for some 700 names
    rows = names.collect()
    assert len({r.masked for r in rows}) == len(rows) == len({r.name for r in rows})
    mask = {r.name: r.masked for r in rows} | {None: None}
    for table, (name, count) in masking.NAMES.items():
        old, new = cat.tables()[table], masked.tables()[table]
        assert new.schema == old.schema
        assert collections.Counter(mask[r[0]] for r in old.select(name).collect()) == collections.Counter(r[0] for r in new.select(name).collect())
        assert sum(r[count] for r in rows) == old.filter(col_of(name).isNotNull()).count()
    assert spark_rows(masked.moviestar.select("gender", "birthdate")) == spark_rows(cat.moviestar.select("gender", "birthdate"))
    full, copy = masking.mask_catalog(cat, 7)
    assert full.filter(~F.col("masked").rlike("^[A-Z0-9]{5} [A-Za-z]{10}$")).isEmpty()
    assert copy.movieexec.filter(~F.col("address").rlike("^[A-Z0-9]{5} [A-Za-z]{10}$")).isEmpty()
    assert copy.movieexec.filter("address is null").count() == cat.movieexec.filter("address is null").count()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_no_similar_star_is_missed(spark):
    rng = random.Random(9)
    stars = list({"".join(rng.choices("abé김", k=rng.randrange(7))) for _ in range(150)} | {"Ann Lee", "ANN LEE"})
    credited = ["".join(rng.choices("abé김 ", k=rng.randrange(8))) for _ in range(200)] + [" ann leé", "Nobody At All", "Nobody At All"]
    batch = [(i % 30, "T", 1990, credited[i % 30], NOW) for i in range(40)]  # ten rows come twice
    found = suggestions.suggest_star_names(
        spark.createDataFrame([("T", 1990, n) for n in credited], "movietitle string, movieyear int, starname string"),
        frame(spark, "credit_batch", batch), spark.createDataFrame([(s,) for s in stars], "name string"))
    counts = collections.Counter(credited + credited[:30])
    want = set()
    for name in counts.keys() - set(stars):
        near = sorted((d, s) for s in stars if (d := edits(name.strip().lower(), s.strip().lower())) <= 2)
        want |= {(name, s, d, i, counts[name]) for i, (d, s) in enumerate(near, 1)} or {(name, None, None, None, counts[name])}
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == want and len(rows) == len(want)


def test_shortened_names_are_never_sent_to_one_place(spark):
    star = spark.createDataFrame([("Ann Lee",)], "name string")
    found = suggestions.suggest_star_names(
        spark.createDataFrame([("T", 1990, "Ann Leo")], "movietitle string, movieyear int, starname string"),
        frame(spark, "credit_batch", []), star)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [_form" in plan  # however small the table of names is
