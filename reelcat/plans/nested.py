"""Nested tables: each studio with its movies and a sampled star roster, and
each executive with the movies they produce and the studios they lead.

Child lists are grouped first and then left-joined to the parents, so a
parent is never multiplied by its children; a parent without children gets
an empty list, never NULL.  Stand-in figures (budgets, fees, salaries, staff
counts) are seeded draws on each entry's key, so the same seed rebuilds the
same table on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.draws import months_before_year, random_int
from reelcat.operators.aggregates import collect_ordered, with_empty_list
from reelcat.operators.changes import append_nested
from reelcat.operators.joins import anti_by_keys, lookup_default
from reelcat.operators.sampling import sample_per_group
from reelcat.sources import schemas
from reelcat.sources.catalog import Catalog

#: Name shown for a president or producer that cannot be found.
UNKNOWN = "Unknown"

#: Ranges of the stand-in figures (inclusive).
BUDGET = (1_000_000, 999_999_999)
ROSTER = (5, 15)
FEE = (10_000, 99_999_999)
GRADE = (1, 10)
CONTRACT_MONTHS = (1, 23)
SALARY = (1_000_000, 999_999_999)
EMPLOYEES = (10, 4_999)


def studio_rosters(cat: Catalog, seed: int) -> DataFrame:
    """The random star roster of every studio as flat rows: 5-15 stars drawn
    with replacement from all stars, each with a fee and a grade."""
    drawn = sample_per_group(cat.studio.select("name"), "name", cat.moviestar.select("name"),
                             "name", *ROSTER, seed, "studioinfo:stars", {"name": "star"})
    return drawn.select(
        F.col("name").alias("studio"), F.col("draw_no").cast("int"), F.col("star").alias("name"),
        random_int(*FEE, seed, "studioinfo:fee", "name", "draw_no").alias("fee"),
        random_int(*GRADE, seed, "studioinfo:grade", "name", "draw_no").cast("int").alias("grade"))


def budget(seed: int) -> Column:
    """A movie's stand-in budget."""
    return random_int(*BUDGET, seed, "studioinfo:budget", "title", "year").alias("budget")


def build_studio_info(cat: Catalog, seed: int) -> DataFrame:
    """One row per studio: name, address, president ('Unknown' when presno
    is NULL or matches no executive), its movies by year then title (with
    producer and a stand-in budget), and 5-15 stars drawn with replacement
    from all stars, in draw order, with a fee and a grade."""
    studios = lookup_default(cat.studio, cat.movieexec, ("presno", "certno"), "name", "president",
                             UNKNOWN)
    movies = lookup_default(cat.movie.filter(F.col("studioname").isNotNull())
                            .select("title", "year", "studioname", "producerno"),
                            cat.movieexec, ("producerno", "certno"), "name", "producer", UNKNOWN)
    entry = F.struct(F.col("title"), F.col("year"),
                     budget(seed), F.col("producer"))
    movie_lists = collect_ordered(movies, ["studioname"], [F.col("year"), F.col("title")], entry,
                                  "movies", split=F.col("year"))
    star_lists = collect_ordered(studio_rosters(cat, seed), ["studio"], [F.col("draw_no")],
                                 F.struct("name", "fee", "grade"), "stars").withColumnRenamed("studio", "_sn")
    out = studios.join(movie_lists, studios["name"] == movie_lists["studioname"], "left") \
        .join(star_lists, F.col("name") == F.col("_sn"), "left")
    movie_type = schemas.STUDIOINFO["movies"].dataType.elementType.simpleString()
    star_type = schemas.STUDIOINFO["stars"].dataType.elementType.simpleString()
    return out.select("name", "address", "president",
                      with_empty_list("movies", movie_type).alias("movies"),
                      with_empty_list("stars", star_type).alias("stars")).to(schemas.STUDIOINFO)


def append_studio_movies(studioinfo: DataFrame, cat: Catalog, accepted: DataFrame, seed: int) -> DataFrame:
    """The nested studio table with newly accepted movies (seq, title, year,
    studioname, producerno) after the entries already there, in seq order, and
    ``appended``, how many each studio gained.  A movie that its studio
    already lists is not added again; stored entries stay as they are."""
    listed = studioinfo.select(F.col("name").alias("studioname"), F.explode("movies").alias("_m")) \
        .select("studioname", "_m.title", "_m.year")
    fresh = anti_by_keys(accepted.filter(F.col("studioname").isNotNull()), listed, ["studioname", "title", "year"])
    named = lookup_default(fresh, cat.movieexec, ("producerno", "certno"), "name", "producer", UNKNOWN)
    entry = F.struct(F.col("title"), F.col("year"), budget(seed), F.col("producer"))
    grown = append_nested(studioinfo.withColumn("_before", F.size("movies")), named, ("name", "studioname"),
                          "movies", entry, [F.col("seq")])
    return grown.withColumn("appended", (F.size("movies") - F.col("_before")).cast("bigint")).drop("_before")


def build_exec_info(cat: Catalog, seed: int) -> DataFrame:
    """One row per executive (executives sharing a name stay separate):
    certno, name, address, net worth, the movies they produce by year then
    title (with a contract date 1-23 months before the movie's year begins
    and a stand-in salary), and the studios they lead by name (with a
    stand-in staff count)."""
    movies = cat.movie.filter(F.col("producerno").isNotNull())
    months = random_int(*CONTRACT_MONTHS, seed, "execinfo:months", "title", "year")
    movie_entry = F.struct(
        F.col("title"), F.col("year"),
        months_before_year("year", months).alias("contract_date"),
        random_int(*SALARY, seed, "execinfo:salary", "title", "year").alias("salary"))
    movie_lists = collect_ordered(movies, ["producerno"], [F.col("year"), F.col("title")],
                                  movie_entry, "movies", split=F.col("year"))
    led = cat.studio.filter(F.col("presno").isNotNull())
    studio_entry = F.struct(
        F.col("name"),
        random_int(*EMPLOYEES, seed, "execinfo:staff", "presno", "name").cast("int").alias("emp_count"))
    studio_lists = collect_ordered(led, ["presno"], [F.col("name")], studio_entry, "studios")
    execs = cat.movieexec.select("certno", "name", "address", "networth")
    out = execs.join(movie_lists, execs["certno"] == movie_lists["producerno"], "left") \
        .join(studio_lists, execs["certno"] == studio_lists["presno"], "left")
    movie_type = schemas.MOVIEEXECINFO["movies"].dataType.elementType.simpleString()
    studio_type = schemas.MOVIEEXECINFO["studios"].dataType.elementType.simpleString()
    return out.select("certno", "name", "address", "networth",
                      with_empty_list("movies", movie_type).alias("movies"),
                      with_empty_list("studios", studio_type).alias("studios")).to(schemas.MOVIEEXECINFO)
