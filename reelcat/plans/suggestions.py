"""Stars with almost the same name as an unknown one, so that misspellings don't
become new stars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.plans.repairs import plain
from reelcat.session import materialize

#: Most characters to insert, delete or replace.
NEAR = 2

#: Bits of a shortened text's hash.  Each costs room in the largest shuffle; texts that
#: share a hash by chance are told apart by their distance.
HASH_BITS = 40


def shortened(name: str) -> Column:
    """Hashes of a text without up to two of its characters.  Texts at distance two
    or less have one in common, so they meet in an equality join; a text of n
    characters has about n * n / 2."""
    text = F.col(name)
    places = F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda i: i > 0)

    def without(t: Column, i: Column) -> Column:
        return F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(text)))

    once = F.transform(places, lambda i: without(text, i))
    twice = F.flatten(F.transform(places, lambda i: F.transform(
        F.filter(places, lambda j: j < i), lambda j: without(without(text, i), j))))
    return F.array_distinct(F.transform(F.concat(F.array(text), once, twice), lambda t: F.xxhash64(t).bitwiseAND((1 << HASH_BITS) - 1)))


def unknown_names(starsin: DataFrame, credit_batch: DataFrame, moviestar: DataFrame) -> DataFrame:
    """Credited names that no star has, with the number of their credits.  Copies of
    a credit in the batch count once."""
    counted = [rows.groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias("credits"))
               for rows, name in ((starsin, "starname"), (credit_batch.dropDuplicates(["seq"]), "name"))]
    names = counted[0].unionByName(counted[1]).filter("name is not null").groupBy("name").agg(F.sum("credits").alias("credits"))
    return names.join(moviestar.select("name"), "name", "left_anti")


def _numbered(texts: DataFrame, number: str) -> DataFrame:
    """Each text once, with a number that is short to pass around."""
    return materialize(texts.distinct().withColumn(number, F.monotonically_increasing_id()))


def suggest_star_names(starsin: DataFrame, credit_batch: DataFrame, moviestar: DataFrame) -> DataFrame:
    """Per unknown name the stars at distance two or less, nearest first; a name
    without any has one row without a ``suggestion``.  Letter case and white space
    around names don't count.

    A table of names is small, but its shortened forms are over a hundred times as
    many rows, which Spark can't foresee: they are told to meet in a sorted join, so
    that neither side is ever sent to one place, and hold only numbers."""
    unknown = materialize(unknown_names(starsin, credit_batch, moviestar).withColumn("_plain", plain("name")))
    stars = moviestar.select(F.col("name").alias("suggestion"), plain("name").alias("_star"))
    # few names are one file, but much work: they are dealt out before they are shortened
    tasks = int(moviestar.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, known = _numbered(unknown.select("_plain"), "_u"), _numbered(stars.select("_star"), "_s")
    forms = asked.repartition(tasks).select("_u", F.explode(shortened("_plain")).alias("_form"))
    meet = known.repartition(tasks).select("_s", F.explode(shortened("_star")).alias("_form"))
    pairs = forms.hint("merge").join(meet, "_form").select("_u", "_s").distinct()
    near = pairs.join(asked, "_u").join(known, "_s").select("_plain", "_star", F.levenshtein("_plain", "_star").alias("distance")) \
        .filter(F.col("distance") <= NEAR)
    found = unknown.join(near.join(stars, "_star"), "_plain", "left")
    order = Window.partitionBy("name").orderBy("distance", "suggestion")
    return found.select("name", "suggestion", "distance",
                        F.when(F.col("distance").isNotNull(), F.row_number().over(order)).alias("place"), "credits")
