"""A copy of the catalog that can be shared: people's names and addresses become
random text, and all references still match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.draws import random_string
from reelcat.session import materialize
from reelcat.sources.catalog import Catalog

#: Where people's names stand, and the name of their count.
NAMES = {"movieexec": ("name", "execs"), "moviestar": ("name", "stars"), "starsin": ("starname", "credits")}
#: Characters in the two words of a mask: capitals and digits, then letters.
WORDS = (5, 10)


def random_text(seed: int, tag: str, *keys: Column | str, words: tuple[int, int] = WORDS) -> Column:
    return F.concat(random_string("x", words[0], seed, tag, *keys), F.lit(" "), random_string("a", words[1], seed, tag, *keys))


def mask_names(names: DataFrame, seed: int, words: tuple[int, int] = WORDS) -> tuple[DataFrame, DataFrame]:
    """Give each of the distinct ``names`` a mask of its own.

    A mask is drawn from the name, so it needs no lookup.  Where several names drew
    the same, all but the first draw again.  Returns (the names with ``masked``, the
    names that drew again with their last ``draw``)."""
    drawn = materialize(names.withColumn("draw", F.lit(0)))
    while True:
        masks = drawn.withColumn("masked", random_text(seed, "mask", "name", "draw", words=words))
        shared = masks.groupBy("masked").agg(F.min("name").alias("_first"), F.max("name").alias("_last")).filter("_first < _last")
        again = materialize(masks.join(shared, "masked").filter("name > _first").select("name"))
        if again.isEmpty():
            return masks.drop("draw"), drawn.filter("draw > 0").select("name", "draw")
        repeat = again.withColumn("_again", F.lit(1))
        drawn = materialize(drawn.join(repeat, "name", "left")
                            .withColumn("draw", F.col("draw") + F.coalesce("_again", F.lit(0))).drop("_again"))


def mask_catalog(cat: Catalog, seed: int, words: tuple[int, int] = WORDS) -> tuple[DataFrame, Catalog]:
    """Returns (per distinct name its mask and the rows that hold it in each table,
    the masked catalog).  Names that are equal in any of the tables get the same
    mask; a NULL stays NULL."""
    tables = cat.tables()
    counted = [tables[t].filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("name")).agg(F.count(F.lit(1)).alias(count))
               for t, (name, count) in NAMES.items()]
    names = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
    names = names.groupBy("name").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for _, c in NAMES.values()])
    masks, redrawn = mask_names(names, seed, words)
    redrawn = materialize(redrawn).select(F.col("name").alias("_name"), "draw")

    def masked(table: str) -> DataFrame:
        rows, column = tables[table], NAMES[table][0]
        # hardly any name draws twice, so this join has next to nothing on its right
        rows = rows.join(redrawn, rows[column] == redrawn["_name"], "left")
        new = {column: F.when(F.col(column).isNotNull(), random_text(
            seed, "mask", column, F.coalesce("draw", F.lit(0)), words=words))}
        if "address" in rows.columns:
            new["address"] = F.when(F.col("address").isNotNull(), random_text(seed, "address", *tables[table].columns[:1], "address"))
        return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in tables[table].columns])

    return masks.select("name", "masked", *[c for _, c in NAMES.values()]), cat.with_tables(**{t: masked(t) for t in NAMES})
