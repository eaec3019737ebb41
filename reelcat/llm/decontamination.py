"""Benchmark decontamination by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a window into
shingles.  A document can hold a window only if it has all of its shingles, so
it is enough to look where its rarest one occurs: the prefix of length one in
the order of rarity.  The shingle's place in the window gives the place that the
window would have in the document; places that don't fit into it are dropped,
and the words there are compared.  Until then only ids, hashes and places are
joined, never texts.

Words are runs of digits, letters a to z (A to Z count as these) and characters
beyond ASCII.  An item of fewer words than a window is one window; items without
words and NULL texts have none.  Rows that repeat an item_id add up.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.llm import tables
from reelcat.llm.expressions import let
from reelcat.session import materialize

WINDOW, SHINGLE = 10, 5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str = "text") -> Column:
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), BETWEEN_WORDS), "")


def runs(w: Column, length: int, use) -> Column:
    """``use(i)`` for each place i, from 1, where so many words begin; one place
    if there are fewer words."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - (length - 1), F.lit(1))), use)


def windows_of(items: DataFrame, window: int) -> DataFrame:
    """Distinct windows of the items: their words and the ids of the items."""
    return (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), words().alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", F.explode(let(F.col("words"), lambda w: runs(w, window, lambda i: F.slice(w, i, window)))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids")))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place where a document holds a window of an item: ``doc_id``,
    ``text_key``, ``start`` (of the words, from 1), ``length`` and ``item_ids``.
    A place may come more than once."""
    known = materialize(windows_of(items, window))
    # shingles of short windows are the windows themselves
    sizes = sorted({min(SHINGLE, r.length) for r in known.select(F.size("window").alias("length")).distinct().collect()})
    if not sizes:
        return docs.sparkSession.createDataFrame([], "doc_id long, text_key long, start int, length int, item_ids array<string>")
    length = F.size("window")
    of_size = F.least(length, F.lit(SHINGLE))
    shingles = known.select("window", F.posexplode(F.transform(
        F.sequence(F.lit(1), length - of_size + 1), lambda i: F.xxhash64(F.slice("window", i, of_size)))).alias("offset", "shingle"))
    wanted = tables.sized_broadcast(shingles.select("shingle").distinct())

    # the order of rarity: where documents have the items' shingles, without any text
    docs = docs.select("doc_id", tables.text_key().alias("text_key"), "text")

    def places(n: int) -> DataFrame:
        hashes = let(words(), lambda w: runs(w, n, lambda i: F.xxhash64(F.slice(w, i, n))))
        return docs.select("doc_id", "text_key", F.posexplode(hashes).alias("place", "shingle")).join(wanted, "shingle")

    seen = materialize(reduce(DataFrame.union, map(places, sizes)))
    counts = seen.groupBy("shingle").count()
    rarest = (shingles.join(counts, "shingle", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rarest"))
              .where("rarest.count > 0").select("rarest.shingle", "rarest.offset", length.alias("length")).distinct())

    # where windows would begin, and the words that are there
    spots = materialize(seen.join(tables.sized_broadcast(rarest), "shingle").where("place >= offset")
                        .groupBy(F.col("doc_id").alias("spot_id"), F.col("text_key").alias("spot_key"))
                        .agg(F.collect_set(F.struct((F.col("place") - F.col("offset") + 1).alias("start"), "length")).alias("spots")))
    there = let(words(), lambda w: F.transform(
        F.filter("spots", lambda s: s["start"] + s["length"] - 1 <= F.size(w)),
        lambda s: F.struct(s["start"].alias("start"), F.slice(w, s["start"], s["length"]).alias("window"))))
    return (docs.join(tables.sized_broadcast(spots), F.col("doc_id").eqNullSafe(F.col("spot_id")) & (F.col("text_key") == F.col("spot_key")))
            .select("doc_id", "text_key", F.inline(there)).join(tables.sized_broadcast(known), "window")
            .select("doc_id", "text_key", "start", length.alias("length"), "item_ids"))


def with_fresh(hits: DataFrame) -> DataFrame:
    """Passages with the number of their words that no earlier one covers, ``fresh``."""
    hits = hits.withColumn("end", F.col("start") + F.col("length"))
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(earlier), F.lit(0)))
    return hits.withColumn("fresh", F.greatest(fresh, F.lit(0)))


def mark_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the words that lie in an item's window, and the items.

    Returns ``doc_id``, ``text_key``, ``n_words``, ``n_hit``, ``n_items``,
    ``item_ids`` (sorted) and ``contaminated``."""
    sums = (with_fresh(find_passages(docs, items, window)).groupBy("doc_id", "text_key")
            .agg(F.sum("fresh").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
            .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "item_ids"))
    rows = docs.select("doc_id", tables.text_key().alias("text_key"), F.size(words()).cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    return (rows.join(sums, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_key") == F.col("hit_key")), "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids"))
            .withColumns({"n_items": F.size("item_ids").cast("long"), "contaminated": F.col("n_hit") > 0}))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any item.  Items shorter than a window
    may be common phrases: they count only if passages of items make up half of
    the document's words."""
    hits = materialize(with_fresh(find_passages(docs, items, window))
                       .groupBy(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
                       .agg(F.max("length").alias("hit_length"), F.sum("fresh").alias("n_hit")))
    enough = (hits["hit_length"] >= window) | (2 * hits["n_hit"] >= F.size(words()))
    return docs.join(tables.sized_broadcast(hits), F.col("doc_id").eqNullSafe(hits["hit_id"])
                     & (tables.text_key() == hits["hit_key"]) & enough, "left_anti")


def report_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document in ``documents`` shares with the items of ``benchmark``."""
    found = mark_contaminated(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
