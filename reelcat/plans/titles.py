"""Titles that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words (letters and digits of any script), single signs, and white space.
TOKENS = r"(?U)[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}\s]|\s+"
WORD, SPACE = r"^[\p{L}\p{Nd}]", r"(?U)^\s"


def compared(title: str) -> Column:
    """A title without white space around it, in capitals."""
    return F.upper(F.regexp_replace(title, r"(?U)^\s+|\s+$", ""))


def parts_of(title: str) -> Column:
    """Every text within a title that has no letter or digit just before or after
    it and neither begins nor ends with white space.

    A title of n words has about n * n / 2 of them, so looking them up costs far less
    than comparing all titles with each other."""
    tokens = F.regexp_extract_all(title, F.lit(TOKENS), F.lit(0))

    def within(t: Column) -> Column:
        # next to a word only another word's edge is free; a sign there would touch it
        def free(i: Column, neighbour: Column) -> Column:
            outside = F.coalesce(F.get(t, neighbour - 1), F.lit(" "))
            return ~F.get(t, i - 1).rlike(SPACE) & ~outside.rlike(WORD)

        places = F.sequence(F.lit(1), F.size(t))
        starts = F.filter(places, lambda i: free(i, i - 1))
        ends = F.filter(places, lambda i: free(i, i + 1))
        return F.flatten(F.transform(starts, lambda a: F.transform(
            F.filter(ends, lambda b: b >= a), lambda b: F.array_join(F.slice(t, a, b - a + 1), ""))))

    return F.array_distinct(F.flatten(F.transform(F.array(tokens), within)))


def title_series(movie: DataFrame) -> DataFrame:
    """Sequels and extended titles: each title that contains another movie's whole
    title as words of its own, with the first year of both and the number of movies
    with the longer title.  Letter case and white space around titles don't count."""
    titles = movie.select(compared("title").alias("title"), "year").filter("title != ''") \
        .groupBy("title").agg(F.min("year").alias("first_year"), F.count(F.lit(1)).alias("movies"))
    bases = titles.select(F.col("title").alias("base_title"), F.col("first_year").alias("base_year"))
    longer = titles.select("*", F.explode(parts_of("title")).alias("base_title")).filter("base_title != title")
    return longer.join(bases, "base_title").select("base_title", "title", "base_year", "first_year", "movies")


TITLE_SERIES_SQL = r"""
with t as materialized (
  select upper(regexp_replace(title, '^\s+|\s+$', '', 'g')) as title, min(year) as first_year, count(*) as movies
  from movie group by 1 having title != ''
), p as materialized (
  select b.title as base_title, t.title, b.first_year as base_year, t.first_year, t.movies
  from t join t b on b.title != t.title and contains(t.title, b.title)
)
select * from p
where regexp_matches(title, '(^|[^\p{L}\p{Nd}])' || regexp_escape(base_title) || '($|[^\p{L}\p{Nd}])')
"""
