"""Column expressions that the operators without Python code share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def range_of(is_below: Callable[[int], Column], bounds: int) -> Column:
    """The number of a row's range among ``bounds`` ascending boundaries, by
    binary search; ``is_below(i)`` tells whether the row lies below boundary i."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(is_below(middle), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, bounds)


def ranges_by(column: str, bounds: Sequence[int]) -> Column:
    """The range of an integer column; NULL lies below all boundaries."""
    return range_of(lambda i: F.col(column).isNull() | (F.col(column) < bounds[i]), len(bounds))
