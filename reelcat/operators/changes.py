"""Table changes as DataFrame transformations: a change returns the new
table, computed with joins, and leaves the old one untouched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.text import blank_to_null
from reelcat.operators.joins import matching_keys


def blanks_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Change batches use '' for "no value": make it NULL in text columns."""
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    wanted = set(cols) if cols is not None else set(text_cols)
    return df.select(*[blank_to_null(c).alias(c) if c in wanted and c in text_cols else F.col(c)
                       for c in df.columns])


def insert_rows(table: DataFrame, rows: DataFrame, constants: dict | None = None) -> DataFrame:
    """Append rows; columns they lack are NULL, ``constants`` fill fixed values."""
    for name, value in (constants or {}).items():
        rows = rows.withColumn(name, F.lit(value))
    return table.unionByName(rows.select(*[c for c in rows.columns if c in table.columns]),
                             allowMissingColumns=True)


def latest_per_key(changes: DataFrame, key: list[str], seq: str) -> DataFrame:
    """The highest-seq change per key (aggregated, so a hot key is combined
    map-side)."""
    others = [c for c in changes.columns if c not in key]
    latest = changes.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(seq)).alias("_c"))
    return latest.select(*key, *[F.col("_c")[c].alias(c) for c in others])


def update_by_key(table: DataFrame, changes: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` of the rows whose key has a change (one change per
    key); NULL in the change writes NULL.  Other rows are unchanged."""
    upd = changes.select(*[F.col(k).alias(f"_k_{k}") for k in key],
                         *[F.col(c).alias(f"_n_{c}") for c in cols], F.lit(True).alias("_hit"))
    joined = table.join(upd, [table[k] == upd[f"_k_{k}"] for k in key], "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col(f"_n_{c}")).otherwise(table[c]).alias(c) if c in cols else table[c]
        for c in table.columns])


def delete_by_keys(table: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """The table without the rows whose key is listed."""
    gone = keys.select(*[F.col(k).alias(f"_d_{k}") for k in key])
    return table.join(gone, [table[k] == gone[f"_d_{k}"] for k in key], "left_anti")


def key_found(keys: DataFrame, table: DataFrame, key: list[str], name: str = "found") -> DataFrame:
    """Add a boolean: is the key present in the table?"""
    present = matching_keys(table, key, keys, key, "_p_").withColumn("_hit", F.lit(True))
    joined = keys.join(present, [keys[k] == present[f"_p_{i}"] for i, k in enumerate(key)], "left")
    return joined.withColumn(name, F.coalesce(F.col("_hit"), F.lit(False))) \
        .drop("_hit", *[f"_p_{i}" for i in range(len(key))])


def sum_deltas(deltas: DataFrame, key: str, amount: str) -> DataFrame:
    """Per ``key`` the sum of the amounts, whether one of them is NULL, and how
    many there are.  Also a streaming aggregation: the sums then grow."""
    return deltas.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.sum(amount).alias("total"), F.max(F.col(amount).isNull()).alias("unknown"), F.count(F.lit(1)).alias("deltas"))


def add_sums(table: DataFrame, sums: DataFrame, key: str, col: str, count_name: str = "changes") -> DataFrame:
    """``col`` plus the sum (from ``sum_deltas``) for its key.  A NULL old value
    or any NULL amount makes the result NULL."""
    sums = sums.select(F.col(key).alias("_key"), "total", "unknown", "deltas")
    joined = table.join(sums, table[key] == sums["_key"], "left")
    dtype = table.schema[col].dataType.simpleString()
    new = F.when(F.col("deltas").isNull(), table[col]) \
        .when(F.col("unknown"), F.lit(None)) \
        .otherwise((table[col] + F.col("total")).cast(dtype))
    return joined.select(*[new.alias(c) if c == col else table[c] for c in table.columns],
                         F.coalesce(F.col("deltas"), F.lit(0)).cast("bigint").alias(count_name))


def increment_by_key(table: DataFrame, deltas: DataFrame, key: str, col: str, amount: str,
                     count_name: str = "changes") -> DataFrame:
    """``col = col + sum(amount)`` per key.  Deltas are summed per key first."""
    return add_sums(table, sum_deltas(deltas, key, amount), key, col, count_name)


def stamp_rows(batch: DataFrame, table: DataFrame, id_col: str, seq: str,
               time_col: str | None = None, now=None) -> DataFrame:
    """Give new rows the next ids after the table's largest (rank by ``seq``
    from 1) and, optionally, a creation time ``now``."""
    from reelcat.operators.windows import number_rows

    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("m")).scalar()
    ranked = number_rows(batch, [F.col(seq)], "_rank")
    out = ranked.withColumn(id_col, (top + F.col("_rank")).cast("bigint")).drop("_rank")
    if time_col is not None:
        # built from text: a zone-less time stays the same in every session time zone
        out = out.withColumn(time_col, F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz"))
    return out


def append_nested(parent: DataFrame, children: DataFrame, key: tuple[str, str], col: str,
                  element: Column, order: list[Column]) -> DataFrame:
    """Append each parent's child objects (in ``order``) to its list ``col``.
    Children are grouped before the join, so parents are never multiplied."""
    from reelcat.operators.aggregates import collect_ordered

    parent_key, child_key = key
    lists = collect_ordered(children, [child_key], order, element, "_new")
    lists = lists.withColumnRenamed(child_key, "_ck")
    joined = parent.join(lists, parent[parent_key] == lists["_ck"], "left")
    elem_type = parent.schema[col].dataType.simpleString()
    return joined.withColumn(col, F.concat(F.col(col), F.coalesce(F.col("_new"),
                                           F.array().cast(elem_type)))).drop("_ck", "_new")
