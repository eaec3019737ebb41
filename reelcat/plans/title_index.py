"""A stored index of movie titles by groups of letters.

Every movie is listed under each group of three neighbouring characters in its
upper-cased title, with the columns that a search shows.  The list is sorted by
group, so a search reads only the files and row groups of one group: the rarest
of those in the text it looks for.  What it finds there still has to be compared
with the whole text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.operators.joins import GROUP_LETTERS, letter_groups
from reelcat.sources import store

SHOWN = ["title", "year", "length", "studioname"]


def write_title_index(movie: DataFrame, folder: str) -> None:
    """Store the index of a movie table, unless ``folder`` holds one already.  A
    group that very many titles have is spread over several files."""
    def listed() -> DataFrame:
        groups = movie.select(F.explode(letter_groups(F.upper("title"), GROUP_LETTERS)).alias("letters"), *SHOWN)
        return groups.repartitionByRange("letters", "title").sortWithinPartitions("letters", "title")

    spark = movie.sparkSession
    rows = store.write_once(spark, f"{folder}/titles", listed)
    store.write_once(spark, f"{folder}/groups", lambda: rows.groupBy("letters").agg(F.count(F.lit(1)).alias("movies")))


def movies_like(spark: SparkSession, folder: str, text: str) -> tuple[DataFrame, int] | None:
    """The movies listed under the rarest letter group of ``text``, and how many
    there are: all whose title contains the text, in any case, and some others.
    None if the text is too short to have a group."""
    groups = spark.range(1).select(F.explode(letter_groups(F.upper(F.lit(text)), GROUP_LETTERS)).alias("letters"))
    known = store.read_latest(spark, f"{folder}/groups")
    rarest = groups.join(known, "letters", "left").fillna(0, ["movies"]).orderBy("movies", "letters").first()
    if rarest is None:
        return None
    rows = store.read_latest(spark, f"{folder}/titles")
    return rows.filter(F.col("letters") == rarest.letters).select(*SHOWN), rarest.movies
