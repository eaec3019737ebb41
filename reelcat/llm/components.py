"""Connected components by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest one it knows."""
    both = links.union(links.select("low", "high"))  # columns by position: high, low
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node ties its smaller neighbours and itself to the smallest one."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    tied = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return tied.union(least)


def components(links: DataFrame) -> DataFrame:
    """The component of every node of a graph, from its links (two columns of
    whole numbers, in any direction, repeated or not).

    Returns ``node`` and ``component``, its smallest node.  Nodes without a link
    to another one are not in the result.  A node with very many links is no
    burden: minima are combined before they are shuffled, and the joins can be
    split.  Each round is written to the shared folder."""
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links, seen = materialize(links.distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:  # stars around the smallest nodes: nothing moves any more
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        links = materialize(_small_star(_large_star(links).distinct()).distinct())
