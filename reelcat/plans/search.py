"""Movie search (multi-criteria, with highlighting) and browsing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.functions.text import highlight, movie_key
from reelcat.operators.filters import (all_of, born_after, contains_text, equals_text, in_range,
                                       is_absent, like_substring, optional_criteria)
from reelcat.operators.windows import number_rows
from reelcat.plans.title_index import movies_like
from reelcat.sources.catalog import Catalog


@dataclass(frozen=True)
class MovieSearch:
    """Search criteria.  Absent criteria (None or '') are not applied; 0 is a
    value.  ``title`` is trimmed; ``mode`` is 'substring' (literal: % and _
    are ordinary) or 'exact'.  Gender counts only with a birth year, and one
    credited star must meet both."""

    title: str | None = None
    mode: str = "substring"
    case_sensitive: bool = False
    length_min: int | None = None
    length_max: int | None = None
    birth_year: int | None = None
    gender: str | None = None


def linked_candidates(cat: Catalog) -> DataFrame:
    """Movies whose studio and studio president exist (exact matches), with
    the president's name and the studio's address."""
    studio = cat.studio.select(F.col("name").alias("_sname"), F.col("address"), F.col("presno"))
    boss = cat.movieexec.select(F.col("certno"), F.col("name").alias("president"))
    return (cat.movie.select("title", "year", "length", "studioname")
            .join(studio, F.col("studioname") == F.col("_sname"))
            .join(boss, F.col("presno") == F.col("certno"))
            .select("title", "year", "length", "president", "studioname", "address"))


def young_cast_movies(cat: Catalog, birth_year: int, gender: str | None) -> DataFrame:
    """(movietitle, movieyear) credited with a star born after ``birth_year``
    (and of ``gender``, when given)."""
    stars = cat.moviestar.filter(born_after("birthdate", birth_year, "gender", gender)) \
        .select(F.col("name").alias("_star"))
    return cat.starsin.join(stars, F.col("starname") == F.col("_star"), "left_semi") \
        .select("movietitle", "movieyear")


def search_movies(cat: Catalog, search: MovieSearch, index: str | None = None) -> DataFrame:
    """Movies meeting every given criterion, ordered by title and year, with
    substring matches highlighted in ``title_marked``.  With the folder of a
    title ``index`` of the movies, a title search reads only what is listed there
    under the text's rarest letters."""
    text = search.title.strip() if search.title is not None else None
    listed = None if index is None or is_absent(text) else movies_like(cat.studio.sparkSession, index, text)
    if listed is None:
        n_movies = cat.movie.count()
    else:
        cat, n_movies = cat.with_tables(movie=listed[0]), listed[1]
    movies = linked_candidates(cat)
    conds = []
    if not is_absent(text):
        if search.mode == "exact":
            conds.append(equals_text("title", text, search.case_sensitive))
        else:
            conds.append(contains_text("title", text, search.case_sensitive))
    if not (is_absent(search.length_min) and is_absent(search.length_max)):
        conds.append(in_range("length", search.length_min, search.length_max))
    found = movies.filter(all_of(conds))
    if not is_absent(search.birth_year):
        young = young_cast_movies(cat, search.birth_year, search.gender)
        found = found.join(young, (found["title"] == young["movietitle"])
                           & (found["year"] == young["movieyear"]), "left_semi")
    marked = highlight("title", text, search.case_sensitive) \
        if not is_absent(text) and search.mode == "substring" else F.col("title")
    ranked = number_rows(found, [F.col("title"), F.col("year")], at_most=n_movies)
    # marked last, so that no title is sorted and stored twice
    return ranked.orderBy("position").select("position", "title", "year", "length", "president", "studioname",
                                             "address", marked.alias("title_marked"))


_SEARCH_BASE = """
with c as (
  select m.title, m.year, m.length, e.name as president, m.studioname, s.address
  from movie m join studio s on m.studioname = s.name join movieexec e on s.presno = e.certno
)
"""

SEARCH_TITLE_SUBSTRING_SQL = _SEARCH_BASE + """
select row_number() over (order by title, year) as position, title, year, length, president,
       studioname, address,
       regexp_replace(title, '(?i)(ER_)',
                      '<font style=''background:yellow;color:red''><b>\\1</b></font>', 'g') as title_marked
from c where contains(upper(title), 'ER_')
"""

SEARCH_TITLE_CASE_SENSITIVE_SQL = _SEARCH_BASE + """
select row_number() over (order by title, year) as position, title, year, length, president,
       studioname, address,
       case when strpos(title, 'Star') > 0 then
         substr(title, 1, strpos(title, 'Star') - 1)
         || '<font style=''background:yellow;color:red''><b>Star</b></font>'
         || substr(title, strpos(title, 'Star') + 4) else title end as title_marked
from c where contains(title, 'Star')
"""

SEARCH_TITLE_EXACT_SQL = _SEARCH_BASE + """
select row_number() over (order by title, year) as position, title, year, length, president,
       studioname, address, title as title_marked
from c where upper(title) = upper('captain''s last star')
"""

SEARCH_LENGTH_RANGE_SQL = _SEARCH_BASE + """
select row_number() over (order by title, year) as position, title, year, length, president,
       studioname, address, title as title_marked
from c where length between 100 and 120
"""

SEARCH_STAR_BORN_AFTER_SQL = _SEARCH_BASE + """
select row_number() over (order by title, year) as position, title, year, length, president,
       studioname, address, title as title_marked
from c where exists (
  select 1 from starsin si join moviestar ms on si.starname = ms.name
  where si.movietitle = c.title and si.movieyear = c.year
    and year(ms.birthdate) > 1985 and starts_with(upper(trim(ms.gender)), 'M'))
"""

SEARCH_MOVIES_SQL = _SEARCH_BASE + """
select row_number() over (order by title, year) as position, title, year, length, president,
       studioname, address,
       regexp_replace(title, '(?i)(star)',
                      '<font style=''background:yellow;color:red''><b>\\1</b></font>', 'g') as title_marked
from c where contains(upper(title), 'STAR') and length between 90 and 150
  and exists (
  select 1 from starsin si join moviestar ms on si.starname = ms.name
  where si.movietitle = c.title and si.movieyear = c.year
    and year(ms.birthdate) > 1990 and starts_with(upper(trim(ms.gender)), 'F'))
"""


def browse_movies(cat: Catalog, title: str | None = None, year: int | None = None,
                  length: int | None = None, producerno: int | None = None,
                  studioname: str | None = None) -> DataFrame:
    """Movies by optional criteria: a case-sensitive title pattern with live
    wildcards ('_' one character, '%' any run) and equalities on the rest.
    Movies without a producer stay, with a NULL name.  Each row carries its
    'title|year' key token.  Ordered by title and year."""
    conds = [optional_criteria(year=year, length=length, producerno=producerno,
                               studioname=studioname)]
    if not is_absent(title):
        conds.append(like_substring("title", title))
    movies = cat.movie.filter(all_of(conds)).select("title", "year", "length", "studioname",
                                                      "producerno")
    producer = cat.movieexec.select(F.col("certno"), F.col("name"))
    joined = movies.join(producer, movies["producerno"] == producer["certno"], "left")
    out = joined.select("title", "year", "length", "studioname", "name",
                        movie_key("title", "year").alias("movie_key"))
    ranked = number_rows(out, [F.col("title"), F.col("year")], at_most=cat.movie.count())
    return ranked.select("position", "title", "year", "length", "studioname", "name",
                         "movie_key").orderBy("position")


BROWSE_MOVIES_SQL = """
select row_number() over (order by m.title, m.year) as position, m.title, m.year, m.length,
       m.studioname, e.name, m.title || '|' || cast(m.year as varchar) as movie_key
from movie m left join movieexec e on e.certno = m.producerno
where m.title like '%St_r%' escape '\\' and m.studioname = 'Lanternfield Pictures'
"""
