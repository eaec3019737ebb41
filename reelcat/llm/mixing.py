"""Mixing the sources of a corpus to target weights.

The words of each source are summed up.  All words are shared among the sources
by weight, but no source gets more than ``most`` times its own words; what it
can't take is shared among the others.  A source's target by its size is its
repetition rate: each of its documents is taken floor(rate) times, and once more
with the rest as probability.

Chance is a hash of the document and a seed, so reruns agree.  Of a few seeds, a
source takes the one that brings its words nearest to the target, which matters
where a few long documents hold much of a source.

Words are separated by ASCII white space.  A NULL text has none, documents
without a source form a source of their own, and rows that repeat id and text
are taken alike.  A source without words has the target 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import tables
from reelcat.operators.windows import number_rows
from reelcat.session import materialize

SEEDS = 32
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def n_words(text: str = "text") -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")).cast("long")


def draw_key() -> Column:
    """What tells documents apart when they are drawn."""
    return F.xxhash64("doc_id", "text")


def is_drawn(seed: Column) -> Column:
    """Whether a document is taken once more, for its ``key`` and source's ``rate``."""
    chance = F.pmod(F.xxhash64("key", seed), F.lit(1 << 30)) / float(1 << 30)
    return chance < F.col("rate") - F.floor("rate")


def level_of(sources: DataFrame, most: float) -> float:
    """The words per unit of weight at which the targets add up to all words.
    Each pass finds more sources at their limit and shares out the rest."""
    total, level, full = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, None
    while True:
        at_limit = most * F.col("source_size") <= level * F.col("weight")
        state = sources.agg(F.count_if(at_limit).alias("full"), F.sum(F.when(at_limit, F.col("source_size"))).alias("held"),
                            F.sum(F.when(~at_limit, F.col("weight"))).alias("weight")).first()
        if state.full == full or not state.weight:
            return level
        full, level = state.full, (total - most * (state.held or 0)) / state.weight


def plan_sources(rows: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """What each source gives to the mix, from one row per document with
    ``source``, ``size`` and ``key``, and from a ``weight`` per source.

    Returns ``source``, ``source_size``, ``target``, ``rate`` and ``seed``.
    Sources that ``weights`` doesn't name have the weight 0."""
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    given = weights.select(F.col("source").alias("of"), "weight")
    sources = materialize(sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left")
                          .select("source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")))
    target = F.least(most * F.col("source_size"), level_of(sources, most) * F.col("weight"))
    rates = sources.select("source", "source_size", target.alias("target"),
                           F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("rate"))

    once_more = [F.sum(F.when(is_drawn(F.lit(seed)), F.col("size")).otherwise(0)) for seed in range(SEEDS)]
    wanted = F.first("target") - F.first(F.floor("rate") * F.col("source_size"))
    seeds = (with_source(rows, rates).groupBy("source")
             .agg(F.array_min(F.array(*[F.struct(F.abs(words - wanted).alias("missed"), F.lit(seed).alias("seed"))
                                        for seed, words in enumerate(once_more)])).alias("best"))
             .select(F.col("source").alias("of"), "best.seed"))
    return materialize(rates.join(seeds, F.col("source").eqNullSafe(F.col("of"))).drop("of"))


def with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with a ``source`` and what the plan says of it."""
    plan = tables.sized_broadcast(plan.withColumnRenamed("source", "of"))
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")


def copies() -> Column:
    """How often the mix takes a document."""
    return (F.floor("rate") + is_drawn(F.col("seed")).cast("int")).cast("int")


def measured(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", "source", n_words().alias("size"), draw_key().alias("key")))


def count_copies(docs: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size`` in words, ``source_size`` and
    ``target`` of its source, and ``copies``, the number of times it is taken."""
    rows = measured(docs)
    return with_source(rows, plan_sources(rows, weights, most)).select(
        "doc_id", "source", "size", "source_size", "target", copies().alias("copies"))


def mix_documents(docs: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    plan = plan_sources(measured(docs), weights, most)
    rows = docs.select("source", draw_key().alias("key"), F.struct("*").alias("row"))
    return with_source(rows, plan).select(F.explode(F.array_repeat("row", copies())).alias("row")).select("row.*")


def weights_in_turn(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """``weights`` dealt out in turn to the sources, in order of their names by
    code point; documents without a source come last."""
    sources = number_rows(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    dealt = F.array(*map(F.lit, weights))[F.pmod(F.col("place") - 1, F.lit(len(weights))).cast("int")]
    return sources.select("source", dealt.alias("weight"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every document of ``documents`` in a mix that weighs its
    sources 1, 2, 3 in turn: ``taken`` words, repeats counted."""
    docs = tables.read(spark, folder, "documents")
    return count_copies(docs, weights_in_turn(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
