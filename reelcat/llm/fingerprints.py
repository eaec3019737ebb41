"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch is the sorted array of the SIZE smallest distinct hashes of a text's
five-word shingles.  The sketch of a text put together from parts is the merged
sketch of the parts (but for shingles across their seams), and two sketches
estimate how alike their texts are, how much of one is in the other, and how
many distinct shingles a text has.  With fewer than SIZE shingles all of this
is exact.

A text of fewer than five words is one shingle; NULL and texts without words
have none and an empty sketch.  Two empty sketches are alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelcat.llm.expressions import let

WORDS, SIZE = 5, 128
#: Hashes are whole numbers below this.
HASHES = 1 << 32


def smallest(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def sketch(text: Column) -> Column:
    """The sketch of a text; letter case and white space don't matter."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")

    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.lit(1)))
        return F.transform(places, lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(w, i, WORDS)), 32))

    return let(words, lambda w: F.when(F.size(w) > 0, smallest(hashes(w))).otherwise(F.array().cast("array<bigint>")))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two texts' shingles taken together."""
    return smallest(F.concat(a, b))


def resemblance(a: Column, b: Column) -> Column:
    """The estimated share of common shingles among those of either text."""
    common = F.size(F.array_intersect(F.array_intersect(a, b), merge(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(common / F.size(merge(a, b)))


def distinct_shingles(a: Column) -> Column:
    """The estimated number of distinct shingles."""
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise(
        F.lit(float((SIZE - 1) * HASHES)) / F.element_at(a, -1))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that the second has."""
    alike = resemblance(a, b)
    common = alike / (1 + alike) * (distinct_shingles(a) + distinct_shingles(b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """A sketch as one string, eight hexadecimal digits a hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
