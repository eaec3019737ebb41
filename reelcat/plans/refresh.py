"""Stored tables and totals that follow a batch of movie form actions without
being made anew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.plans.movies import MOVIE_COLUMNS, manage_movies
from reelcat.session import materialize
from reelcat.sources import parts, schemas, store
from reelcat.sources.catalog import Catalog

#: Outcomes of actions that took effect.
DONE = ("deleted", "inserted", "updated")


def refresh_movie_years(cat: Catalog, movie_changes: DataFrame, seed: int, folder: str) -> DataFrame:
    """Store the movie table at ``folder`` in parts of one release year and apply
    the batch to it, writing only the years in which an action took effect.

    Returns, per year with movies before or after: ``rows_before``,
    ``rows_after`` and the number of actions ``applied``.  A rerun with the same
    folder does what is missing and applies nothing twice."""
    spark, movies = movie_changes.sparkSession, f"{folder}/movie"
    if not parts.has_step(spark, movies, 0):
        parts.write_parts(cat.movie.select(*MOVIE_COLUMNS), cat.movie, movies, 0, "year", ["title"])
    before = parts.read_parts(spark, movies, schemas.MOVIE, "year", 0)
    if not parts.has_step(spark, movies, 1):
        table, outcomes = manage_movies(cat.with_tables(movie=before), movie_changes, seed)
        done = store.replace_table(outcomes, f"{folder}/outcomes").filter(F.col("outcome").isin(*DONE))
        years = [r.year for r in done.select("year").distinct().collect()]  # one row a changed part
        parts.write_parts(materialize(table.filter(F.col("year").isin(years))), done, movies, 1, "year", ["title"])
    after = parts.read_parts(spark, movies, schemas.MOVIE, "year", 1)
    done = store.read_latest(spark, f"{folder}/outcomes").filter(F.col("outcome").isin(*DONE))
    zero, one = F.lit(0), F.lit(1)
    return before.select("year", one.alias("b"), zero.alias("a"), zero.alias("d")) \
        .union(after.select("year", zero, one, zero)).union(done.select("year", zero, zero, one)) \
        .groupBy("year").agg(F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"), F.sum("d").alias("applied")) \
        .filter("rows_before > 0 or rows_after > 0")


def studio_totals(movie: DataFrame, sign: int = 1) -> DataFrame:
    """Per studio name the movies, those of known length, and their minutes, all
    times ``sign``: what the movies add to stored totals, or take from them."""
    return movie.filter(F.col("studioname").isNotNull()).groupBy(F.col("studioname").alias("name")).agg(
        (sign * F.count(F.lit(1))).alias("movies"), (sign * F.count("length")).alias("known"),
        (sign * F.coalesce(F.sum("length"), F.lit(0))).alias("minutes"))


def add_totals(*totals: DataFrame) -> DataFrame:
    """Totals of several tables in one; studios without movies are dropped."""
    first, *rest = totals
    for more in rest:
        first = first.unionByName(more)
    return first.groupBy("name").agg(*[F.sum(c).alias(c) for c in ("movies", "known", "minutes")]).filter("movies > 0")


def refresh_studio_totals(cat: Catalog, movie_changes: DataFrame, folder: str) -> DataFrame:
    """Bring each studio's stored totals at ``folder`` up to date after a batch of
    movie form actions (inserted movies stay as given).

    Only movies that the batch names are read in full: as they were before, they
    leave the totals, and as they are now, they join them.  Returns, per studio with
    movies before or after: ``movies_before``, ``movies_after``, ``known_after``
    (movies of known length) and ``mean_length_after``."""
    spark = movie_changes.sparkSession
    before = store.write_once(spark, f"{folder}/totals_before", lambda: studio_totals(cat.movie))

    def changed() -> DataFrame:
        keys = ["title", "year"]
        old = materialize(cat.movie.select(*MOVIE_COLUMNS).join(movie_changes.select(*keys).distinct(), keys, "left_semi"))
        new, _ = manage_movies(cat.with_tables(movie=old), movie_changes, seed=0, fill=False)
        return add_totals(before, studio_totals(old, -1), studio_totals(new))

    after = store.write_once(spark, f"{folder}/totals", changed).select(
        "name", F.col("movies").alias("movies_after"), F.col("known").alias("known_after"), "minutes")
    joined = before.select("name", F.col("movies").alias("movies_before")).join(after, "name", "full")
    return joined.join(cat.studio.select("name"), "name", "left_semi").select(
        "name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("movies_before", "movies_after", "known_after")],
        F.when(F.col("known_after") > 0, F.col("minutes") / F.col("known_after")).alias("mean_length_after"))
