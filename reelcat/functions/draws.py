"""Seeded, reproducible random draws.

``rand(seed)`` depends on how rows are partitioned, so a recomputed partition
(after a lost executor) or a different cluster size would draw other values.
A draw here is instead a 64-bit hash of the seed, a purpose tag and the row's
own key columns: the same row always draws the same value, on any partitioning.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcat.functions.text import col_of


def draw(seed: int, tag: str, *keys: Column | str) -> Column:
    """A signed 64-bit pseudo-random value for each row."""
    return F.xxhash64(F.lit(int(seed)), F.lit(tag), *[col_of(k) for k in keys])


def random_int(lo: int, hi: int, seed: int, tag: str, *keys: Column | str) -> Column:
    """A whole number from ``lo`` to ``hi``, both included (BIGINT)."""
    span = int(hi) - int(lo) + 1
    return F.lit(int(lo)).cast("bigint") + F.pmod(draw(seed, tag, *keys), F.lit(span))


def random_index(size: Column, seed: int, tag: str, *keys: Column | str) -> Column:
    """1-based index into a pool of ``size`` rows; NULL for an empty pool."""
    return F.when(size > 0, F.pmod(draw(seed, tag, *keys), size) + 1)


def coin(seed: int, tag: str, *keys: Column | str) -> Column:
    """A fair boolean."""
    return F.pmod(draw(seed, tag, *keys), F.lit(2)) == 0


def random_date(base: _dt.date, max_days: int, seed: int, tag: str, *keys: Column | str) -> Column:
    """``base`` plus a random 0..max_days whole days."""
    return F.date_add(F.lit(base), random_int(0, max_days, seed, tag, *keys).cast("int"))


def months_before_year(year: Column | str, months: Column) -> Column:
    """1 January of ``year`` less ``months`` whole months."""
    return F.add_months(F.make_date(col_of(year), F.lit(1), F.lit(1)), -months.cast("int"))


#: Alphabets of the random-string kinds: 'x' upper-case letters and digits,
#: 'a' mixed-case letters.
ALPHABETS = {
    "x": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "a": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
}


def random_string(kind: str, length: int, seed: int, tag: str, *keys: Column | str) -> Column:
    """A random text of ``length`` characters from the alphabet of ``kind``."""
    alphabet = ALPHABETS[kind]
    key_cols = [col_of(k) for k in keys]
    letters = F.transform(
        F.sequence(F.lit(1), F.lit(int(length))),
        lambda i: F.substring(
            F.lit(alphabet),
            (F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(tag), i, *key_cols),
                    F.lit(len(alphabet))) + 1).cast("int"),
            1),
    )
    return F.array_join(letters, "")
