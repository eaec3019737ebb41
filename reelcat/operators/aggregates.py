"""Grouping, table-wide statistics, ordered lists and frequency picks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.draws import draw
from reelcat.functions.text import col_of


def exact_mean(total: Column, count: Column, scale: int = 0) -> Column:
    """``total / count`` with ``scale`` decimals, rounded half away from zero
    in whole-number arithmetic; NULL without rows."""
    units = (total.cast(f"decimal({38 - scale},{scale})") * 10 ** scale).cast("decimal(38,0)")
    n = F.when(count > 0, count).cast("decimal(20,0)")
    rounded = F.call_function("div", (F.abs(units) * 2 + n).cast("decimal(38,0)"), n * 2)
    return (F.signum(units).cast("decimal(1,0)") * rounded.cast("decimal(19,0)") / 10 ** scale).cast(f"decimal(18,{scale})")


#: Rows that a task gets where it must hold them all to join or to group them.
TASK_ROWS = 100_000


def dealt_by(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to as many tasks as ``rows`` rows need, so that a task
    needs no more memory for a larger table.  Joins and groups by these keys, or by more
    than these, then move no rows.  Not for keys of which one may have a large share of the rows."""
    return df.repartition(rows // TASK_ROWS + 1, *keys)


def frequent_values(df: DataFrame, col: str, share: float) -> list:
    """All values that more than ``share`` of the rows have, and perhaps some rarer ones:
    at most ``1 / share`` values, found in one pass that shuffles no rows."""
    return df.stat.freqItems([col], share).first()[0]


def group_count(df: DataFrame, by: list[str], name: str = "cnt", col: str | None = None,
                min_count: int | None = None) -> DataFrame:
    """GROUP BY with count(*) or count(col), and an optional HAVING count >= n."""
    counted = df.groupBy(*by).agg(
        (F.count(F.col(col)) if col else F.count(F.lit(1))).alias(name))
    return counted.filter(F.col(name) >= min_count) if min_count is not None else counted


def global_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: rows, known (non-NULL) values, and their sum, mean and max."""
    c = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(c).alias("known"),
        F.sum(c).alias("sum"),
        F.avg(c).alias("avg"),
        F.max(c).alias("max"),
    )


def collect_ordered(df: DataFrame, by: list[str], order: list[Column], value: Column,
                    name: str, split: Column | None = None) -> DataFrame:
    """One row per group with the ordered list of ``value``.

    The list is built by sorting structs whose leading fields are the order
    keys.  For a hot group, ``split`` (an order-preserving coarse key, such as
    the year when lists are ordered by year) first sorts each (group, split)
    part in parallel; the parts are then concatenated in split order, so the
    final step orders only one entry per part.
    """
    keyed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], value.alias("_v"))
    # Collecting a list reduces nothing map-side, so the rows are shuffled by
    # their group (and split) first and collected in one parallel pass.
    if split is None:
        grouped = df.repartition(*[F.col(b) for b in by]).groupBy(*by).agg(
            F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["_v"]).alias(name))
        return grouped
    tagged = df.withColumn("_split", split)
    parts = tagged.repartition(*[F.col(b) for b in by], F.col("_split")).groupBy(*by, "_split").agg(
        F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["_v"]).alias("_l"))
    merged = parts.groupBy(*by).agg(
        F.sort_array(F.collect_list(F.struct(F.col("_split").alias("_s"), F.col("_l")))).alias("_p"))
    return merged.select(*by, F.flatten(F.transform("_p", lambda p: p["_l"])).alias(name))


def with_empty_list(c: Column | str, element_type: str) -> Column:
    """A list column that is [] rather than NULL for a group with no rows."""
    return F.coalesce(col_of(c), F.array().cast(f"array<{element_type}>"))


def pick_top(counts: DataFrame, value: str, cnt: str, largest: bool, seed: int,
             tag: str) -> DataFrame:
    """The one row with the largest (or smallest) count, ties broken by a
    seeded draw on the value.  ``orderBy().limit(1)`` runs as a distributed
    top-k, so only one row per task reaches the final merge."""
    tie = draw(seed, tag, F.col(value))
    order = F.col(cnt).desc() if largest else F.col(cnt).asc()
    return counts.orderBy(order, tie, F.col(value).asc_nulls_last()).limit(1)


def most_frequent(df: DataFrame, col: str, seed: int, tag: str = "mode",
                  keep_null: bool = False, name: str = "cnt") -> DataFrame:
    """Mode of ``col`` with random ties; NULL is a value only with keep_null."""
    rows = df if keep_null else df.filter(F.col(col).isNotNull())
    return pick_top(rows.groupBy(col).agg(F.count(F.lit(1)).alias(name)), col, name, True, seed, tag)


def least_frequent(df: DataFrame, col: str, seed: int, tag: str = "rarest",
                   name: str = "cnt") -> DataFrame:
    """Rarest non-NULL value of ``col`` with random ties."""
    rows = df.filter(F.col(col).isNotNull())
    return pick_top(rows.groupBy(col).agg(F.count(F.lit(1)).alias(name)), col, name, False, seed, tag)


def row_at_max(df: DataFrame, by: str, key: str, seed: int, tag: str = "latest") -> DataFrame:
    """The row with the largest non-NULL ``by``; among rows sharing it, one
    drawn at random (seeded on ``key``).  The row of several tables together is
    that of their own such rows."""
    pick = F.struct(F.col(by), draw(seed, tag, F.col(key)).alias("_d"), F.col(key).alias("_k"))
    return df.filter(F.col(by).isNotNull()).agg(F.max_by(F.struct(*df.columns), pick).alias("_row")) \
        .filter(F.col("_row").isNotNull()).select("_row.*")


def value_at_max(df: DataFrame, value: str, by: str, key: str, seed: int,
                 tag: str = "latest") -> DataFrame:
    """One row (by, value) for the row with the largest non-NULL ``by``; among
    rows sharing it, one drawn at random (seeded on ``key``)."""
    return row_at_max(df.select(*dict.fromkeys([by, value, key])), by, key, seed, tag).select(by, value)
