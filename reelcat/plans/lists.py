"""Ordered lists per entity: what each executive produces, what each star is
credited in, and each credited movie's cast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.functions.text import title_year
from reelcat.operators.aggregates import collect_ordered, with_empty_list
from reelcat.plans.reports import youngest_first
from reelcat.sources.catalog import Catalog


def produced_lists(movie: DataFrame) -> DataFrame:
    """(producerno, produced): 'title(year)' per producer, by year then title.
    Split by year, so a prolific producer's list is sorted in parallel parts."""
    movies = movie.filter(F.col("producerno").isNotNull())
    return collect_ordered(movies, ["producerno"], [F.col("year"), F.col("title")],
                           title_year("title", "year"), "produced", split=F.col("year"))


def producer_filmography(cat: Catalog) -> DataFrame:
    """Every executive with the ordered list of the movies they produce."""
    lists = produced_lists(cat.movie)
    joined = cat.movieexec.join(lists, cat.movieexec["certno"] == lists["producerno"], "left")
    produced = with_empty_list("produced", "string")
    return joined.select("certno", "name", F.size(produced).cast("bigint").alias("movies"),
                         produced.alias("produced"))


PRODUCER_FILMOGRAPHY_SQL = """
with l as (
  select producerno, count(*) as n,
         list(title || '(' || cast(year as varchar) || ')' order by year, title) as produced
  from movie where producerno is not null group by producerno
)
select e.certno, e.name, coalesce(l.n, 0) as movies,
       coalesce(l.produced, []::varchar[]) as produced
from movieexec e left join l on l.producerno = e.certno
"""


def credit_lists(starsin: DataFrame) -> DataFrame:
    """(starname, films): 'movietitle(movieyear)' per credited name, by year
    then title, repeats kept.  Split by year: the hot star's list is sorted
    in parallel parts."""
    return collect_ordered(starsin, ["starname"], [F.col("movieyear"), F.col("movietitle")],
                           title_year("movietitle", "movieyear"), "films",
                           split=F.col("movieyear"))


def star_filmography(cat: Catalog) -> DataFrame:
    """Every star with the ordered list of the movies they are credited in."""
    lists = credit_lists(cat.starsin)
    joined = cat.moviestar.join(lists, cat.moviestar["name"] == lists["starname"], "left")
    films = with_empty_list("films", "string")
    return joined.select("name", F.size(films).cast("bigint").alias("credits"), films.alias("films"))


STAR_FILMOGRAPHY_SQL = """
with l as (
  select starname,
         list(movietitle || '(' || cast(movieyear as varchar) || ')' order by movieyear, movietitle) as films
  from starsin group by starname
)
select s.name, coalesce(len(l.films), 0) as credits, coalesce(l.films, []::varchar[]) as films
from moviestar s left join l on l.starname = s.name
"""


def movie_cast_lists(cat: Catalog) -> DataFrame:
    """Every credited (title, year) with its credit count and its cast,
    youngest first; unmatched credits are counted but not named."""
    credits = cat.starsin.groupBy("movietitle", "movieyear").agg(
        F.count(F.lit(1)).alias("credits"))
    stars = cat.moviestar.select("name", "birthdate")
    named = cat.starsin.join(stars, cat.starsin["starname"] == stars["name"])
    casts = collect_ordered(named, ["movietitle", "movieyear"], youngest_first(), F.col("name"), "cast")
    joined = credits.join(casts, ["movietitle", "movieyear"], "left")
    return joined.select(F.col("movietitle").alias("title"), F.col("movieyear").alias("year"),
                         "credits", with_empty_list("cast", "string").alias("cast"))


MOVIE_CAST_LISTS_SQL = """
with c as (select movietitle, movieyear, count(*) as credits from starsin group by 1, 2),
n as (
  select si.movietitle, si.movieyear,
         list(ms.name order by ms.birthdate desc nulls first, ms.name) as "cast"
  from starsin si join moviestar ms on si.starname = ms.name group by 1, 2
)
select c.movietitle as title, c.movieyear as year, c.credits,
       coalesce(n."cast", []::varchar[]) as "cast"
from c left join n on n.movietitle = c.movietitle and n.movieyear = c.movieyear
"""
