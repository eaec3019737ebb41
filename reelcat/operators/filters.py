"""Projections and predicates.  Each returns a Column or a filtered DataFrame;
criteria given as None or '' are absent, while 0 is a value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.text import col_of, like_live


def is_absent(value) -> bool:
    return value is None or (isinstance(value, str) and value == "")


def all_of(conditions: list[Column]) -> Column:
    """AND of the given conditions; no condition means every row."""
    return reduce(lambda a, b: a & b, conditions) if conditions else F.lit(True)


def project(df: DataFrame, **exprs: Column | str) -> DataFrame:
    return df.select(*[col_of(e).alias(name) for name, e in exprs.items()])


def equal_to(c: Column | str, value) -> Column:
    return col_of(c) == F.lit(value)


def filter_equal(df: DataFrame, **values) -> DataFrame:
    return df.filter(all_of([equal_to(k, v) for k, v in values.items()]))


def in_range(c: Column | str, lo=None, hi=None) -> Column:
    """Inclusive bounds, each optional; a NULL value never qualifies."""
    c = col_of(c)
    conds = [c.isNotNull()]
    if not is_absent(lo):
        conds.append(c >= F.lit(lo))
    if not is_absent(hi):
        conds.append(c <= F.lit(hi))
    return all_of(conds)


def filter_range(df: DataFrame, c: str, lo=None, hi=None) -> DataFrame:
    return df.filter(in_range(c, lo, hi))


def contains_text(c: Column | str, text: str, case_sensitive: bool) -> Column:
    """Literal substring match: '%' and '_' are ordinary characters."""
    c = col_of(c)
    if case_sensitive:
        return c.contains(F.lit(text))
    return F.upper(c).contains(F.upper(F.lit(text)))


def filter_contains(df: DataFrame, c: str, text: str, case_sensitive: bool) -> DataFrame:
    return df.filter(contains_text(c, text, case_sensitive))


def equals_text(c: Column | str, text: str, case_sensitive: bool) -> Column:
    """Whole-value match of the raw text."""
    c = col_of(c)
    if case_sensitive:
        return c == F.lit(text)
    return F.upper(c) == F.upper(F.lit(text))


def filter_exact(df: DataFrame, c: str, text: str, case_sensitive: bool) -> DataFrame:
    return df.filter(equals_text(c, text, case_sensitive))


def like_substring(c: Column | str, pattern: str, fold_case: bool = False) -> Column:
    """Substring match in which '%' and '_' stay wildcards."""
    c = col_of(c)
    pat = "%" + like_live(pattern) + "%"
    return c.ilike(pat) if fold_case else c.like(pat)


def filter_like(df: DataFrame, c: str, pattern: str, fold_case: bool = False) -> DataFrame:
    return df.filter(like_substring(c, pattern, fold_case))


def optional_criteria(**criteria) -> Column:
    """Equality on every supplied criterion (None and '' are absent)."""
    return all_of([equal_to(k, v) for k, v in criteria.items() if not is_absent(v)])


def filter_optional(df: DataFrame, **criteria) -> DataFrame:
    return df.filter(optional_criteria(**criteria))


def filter_null(df: DataFrame, c: str, keep_null: bool) -> DataFrame:
    return df.filter(F.col(c).isNull() if keep_null else F.col(c).isNotNull())


def born_after(birthdate: Column | str, year: int | None, gender: Column | str,
               gender_code: str | None) -> Column:
    """Birth year strictly after ``year``; with a gender code, the gender,
    trimmed and upper-cased, must start with the code's upper-cased first
    letter.  NULL birthdate or gender never qualifies."""
    conds = []
    if not is_absent(year):
        conds.append(F.year(col_of(birthdate)) > F.lit(int(year)))
    if not is_absent(gender_code):
        letter = gender_code.strip()[:1].upper()
        conds.append(F.upper(F.trim(col_of(gender))).startswith(F.lit(letter)))
    return all_of(conds)
