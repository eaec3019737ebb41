"""Sorting with the catalog's NULL placement, and label/value rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_key(column: str, descending: bool = False) -> Column:
    """NULLs sort last ascending and first descending (as NULL compares
    greater than any value), which differs from Spark's default."""
    c = F.col(column)
    return c.desc_nulls_first() if descending else c.asc_nulls_last()


def sort_rows(df: DataFrame, *keys: str | tuple[str, str] | int) -> DataFrame:
    """Sort by several keys, each a column name, (name, 'asc'|'desc') or a
    1-based column position, with the NULL placement of ``sort_key``."""
    order = []
    for key in keys:
        name, direction = (key, "asc") if not isinstance(key, tuple) else key
        if isinstance(name, int):
            name = df.columns[name - 1]
        order.append(sort_key(name, direction == "desc"))
    return df.orderBy(*order)


def label_value_rows(df: DataFrame, ids: list[str], columns: dict[str, str],
                     label: str = "label", value: str = "value") -> DataFrame:
    """Turn each record into one (ids..., ord, label, value) row per column:
    ``columns`` maps a column to its display label, in display order; values
    are shown as text."""
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(i + 1).alias("ord"), F.lit(text).alias(label),
                               F.col(c).alias(value)) for i, (c, text) in enumerate(columns.items())])
    return cast.select(*ids, F.inline(pairs))
