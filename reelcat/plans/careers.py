"""Stars over time and through their movies: spells with a studio, and chains of
shared movies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.operators.aggregates import frequent_values
from reelcat.operators.windows import number_runs
from reelcat.plans.repairs import known_casts
from reelcat.session import SavedSteps, materialize
from reelcat.sources.catalog import Catalog

#: So many steps of a search are read one by one before they are put together.
STEPS_APART = 20

#: A star with such a share of all credits is too much for one task.
BUSY_SHARE = 0.01


def star_studio_spells(cat: Catalog) -> DataFrame:
    """Each star's career as spells: unbroken runs of movies for the same studio
    (no studio counts as one), in order of year and title.  Credits of unknown
    movies are left out, repeated ones count once.

    Credits are dealt out by movie once, for both the repeated ones and the join, and then
    by star, so that a career is put together where it is.  Only the careers of
    the busiest stars are spread over tasks by year."""
    movie = cat.movie.select(F.col("title").alias("movietitle"), F.col("year").alias("movieyear"), "studioname")
    credits = cat.starsin.select("starname", "movietitle", "movieyear").filter("starname is not null")
    made = credits.repartition("movietitle", "movieyear").distinct().join(movie, ["movietitle", "movieyear"])
    busy = F.col("starname").isin(frequent_values(credits, "starname", BUSY_SHARE))
    whole = number_runs(made.filter(~busy), ["starname"], None, ["movieyear", "movietitle"], "studioname", "spell")
    by_year = number_runs(made.filter(busy), ["starname"], "movieyear", ["movietitle"], "studioname", "spell")
    return _sum_up(whole).unionByName(_sum_up(by_year))


def _sum_up(spells: DataFrame) -> DataFrame:
    return spells.groupBy("starname", "spell").agg(
        F.max("studioname").alias("studioname"), F.count(F.lit(1)).alias("movies"),
        F.min("movieyear").alias("first_year"), F.max("movieyear").alias("last_year"))


STAR_STUDIO_SPELLS_SQL = """
with c as (
  select distinct starname, movietitle, movieyear, m.studioname
  from starsin join movie m on m.title = movietitle and m.year = movieyear
), r as (
  select *, row_number() over w as n, lag(studioname) over w is distinct from studioname as changed
  from c window w as (partition by starname order by movieyear, movietitle)
), s as (
  select *, sum(case when changed or n = 1 then 1 else 0 end) over (partition by starname order by n) as spell from r
)
select starname, cast(spell as bigint) as spell, max(studioname) as studioname, count(*) as movies,
       min(movieyear) as first_year, max(movieyear) as last_year
from s group by starname, spell
"""


def star_separation(cat: Catalog, start: str | None = None) -> DataFrame:
    """The shortest chain of shared movies from one star to every other one.

    For each star: ``steps`` (0 for the start, NULL without a chain), the star
    ``previous`` to it in a shortest chain and a movie that both are credited
    with.  Of several, the first star, then the earliest movie and the first title
    are given.  Without ``start``, chains begin at the first credited star.

    The search goes out one step at a time.  A movie is looked at only in the step
    that first reaches it, so all steps together read each credit a few times,
    however long the chains are."""
    movie = ["movietitle", "movieyear"]
    names = cat.moviestar.select(F.col("name").alias("starname"))
    saved = SavedSteps()
    left = saved.save(known_casts(cat))
    first = left.agg(F.min("starname").alias("starname")) if start is None else names.filter(F.col("starname") == start)
    nobody = F.lit(None).cast("string")
    reached = materialize(first.filter("starname is not null").select(
        "starname", F.lit(0).alias("steps"), nobody.alias("previous"), nobody.alias("movietitle"), F.lit(None).cast("int").alias("movieyear")))
    found, steps = [reached], 0
    while not reached.isEmpty():
        steps += 1
        movies = materialize(left.join(reached.select("starname"), "starname", "left_semi")
                             .groupBy(*movie).agg(F.min("starname").alias("previous")))
        way = F.min(F.struct("previous", "movieyear", "movietitle")).alias("way")
        reached = materialize(
            left.join(movies, movie).join(reached.select("starname"), "starname", "left_anti").groupBy("starname").agg(way)
            .select("starname", F.lit(steps).alias("steps"), "way.previous", "way.movietitle", "way.movieyear"))
        found.append(reached)
        if len(found) > STEPS_APART:
            found = [materialize(reduce(DataFrame.union, found))]
        left = saved.save(left.join(movies, movie, "left_anti"))
    return cat.moviestar.select("name").join(
        reduce(DataFrame.union, found).withColumnRenamed("starname", "name"), "name", "left") \
        .select("name", "steps", "previous", "movietitle", "movieyear")
