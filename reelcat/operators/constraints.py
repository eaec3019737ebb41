"""Constraints as batch validation.

Each row of a batch gets the first failing code, in the precedence
OTHER (domain limits), NOT_NULL, CHECK, UNIQUE, FK_PARENT_MISSING /
FK_CHILD_EXISTS, or 'accepted'.  A bad row never stops the batch.

UNIQUE holds against the table and against *accepted* rows of lower seq: in a
group of rows sharing a new key, the first row that passes every other check
is accepted and claims the key; rows after it are UNIQUE, rows before it keep
their own failure.  That first row is found with a grouped min(seq), so a hot
key is combined map-side rather than sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcat.functions.text import col_of
from reelcat.operators.joins import matching_keys
from reelcat.session import materialize

ACCEPTED = "accepted"
OTHER = "OTHER"
NOT_NULL = "NOT_NULL"
CHECK = "CHECK"
UNIQUE = "UNIQUE"
FK_PARENT_MISSING = "FK_PARENT_MISSING"
FK_CHILD_EXISTS = "FK_CHILD_EXISTS"


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def check_not_null(cols: list[str]) -> Column:
    """True where a required column is NULL."""
    return any_of([F.col(c).isNull() for c in cols])


def check_predicate(expr: Column) -> Column:
    """True where a CHECK predicate is false; NULL passes, as in SQL."""
    return ~F.coalesce(expr, F.lit(True))


def check_domain(bounds: dict[str, tuple]) -> Column:
    """True where a value breaks its limits.  ``bounds`` maps a column to
    ('length', max_chars) for text or ('range', lo, hi) for numbers; NULL
    passes."""
    conds = []
    for c, spec in bounds.items():
        if spec[0] == "length":
            conds.append(F.coalesce(F.char_length(F.col(c)) > F.lit(spec[1]), F.lit(False)))
        else:
            conds.append(F.coalesce(~F.col(c).between(spec[1], spec[2]), F.lit(False)))
    return any_of(conds)


def parent_missing(batch: DataFrame, parent: DataFrame, pairs: list[tuple[str, str]],
                   name: str) -> DataFrame:
    """Add ``name``: true where the batch's non-NULL reference matches no
    parent key.  A NULL reference passes."""
    parent_keys = matching_keys(parent, [p for _, p in pairs], batch, [b for b, _ in pairs], "_pk") \
        .withColumn("_found", F.lit(True))
    cond = [batch[b] == parent_keys[f"_pk{i}"] for i, (b, _) in enumerate(pairs)]
    joined = batch.join(parent_keys, cond, "left")
    has_ref = reduce(lambda a, b: a & b, [batch[b].isNotNull() for b, _ in pairs])
    return joined.withColumn(name, has_ref & F.col("_found").isNull()) \
        .drop("_found", *[f"_pk{i}" for i in range(len(pairs))])


def children_exist(batch: DataFrame, child: DataFrame, pairs: list[tuple[str, str]],
                   name: str) -> DataFrame:
    """Add ``name``: true where some child row references the batch's key."""
    child_keys = matching_keys(child, [c for _, c in pairs], batch, [b for b, _ in pairs], "_ck") \
        .withColumn("_child", F.lit(True))
    cond = [batch[b] == child_keys[f"_ck{i}"] for i, (b, _) in enumerate(pairs)]
    joined = batch.join(child_keys, cond, "left")
    return joined.withColumn(name, F.col("_child").isNotNull()) \
        .drop("_child", *[f"_ck{i}" for i in range(len(pairs))])


def first_code(checks: list[tuple[str, Column]], ok: str = ACCEPTED) -> Column:
    """The code of the first failing check, else ``ok``."""
    return F.coalesce(*[F.when(cond, F.lit(code)) for code, cond in checks], F.lit(ok))


def resolve_unique(batch: DataFrame, key: list[str], seq: str, before: list[tuple[str, Column]],
                   in_table: Column, after: list[tuple[str, Column]], name: str = "outcome") -> DataFrame:
    """Outcome per row with UNIQUE against the table and earlier accepted rows.

    ``before`` are the checks that precede UNIQUE, ``after`` those that
    follow it; ``in_table`` is true where the key already exists.
    """
    pre = first_code(before, ok="")
    fails_after = any_of([cond for _, cond in after])
    flagged = batch.withColumn("_pre", pre).withColumn("_in_table", F.coalesce(in_table, F.lit(False))) \
        .withColumn("_after", F.coalesce(fails_after, F.lit(False)))
    flagged = materialize(flagged)
    eligible = flagged.filter((F.col("_pre") == "") & ~F.col("_in_table") & ~F.col("_after"))
    claims = eligible.groupBy(*key).agg(F.min(seq).alias("_claim"))
    claims = claims.select(*[F.col(k).alias(f"_ck_{k}") for k in key], "_claim")
    joined = flagged.join(claims, [flagged[k] == claims[f"_ck_{k}"] for k in key], "left")
    outcome = (F.when(F.col("_pre") != "", F.col("_pre"))
               .when(F.col("_in_table"), F.lit(UNIQUE))
               .when(F.col("_claim") < F.col(seq), F.lit(UNIQUE))
               .otherwise(first_code(after)))
    return joined.withColumn(name, outcome).drop("_pre", "_in_table", "_after", "_claim",
                                                 *[f"_ck_{k}" for k in key])


def key_exists(batch: DataFrame, table: DataFrame, pairs: list[tuple[str, str]],
               name: str) -> DataFrame:
    """Add ``name``: true where the batch's key is a key of the table."""
    keys = matching_keys(table, [t for _, t in pairs], batch, [b for b, _ in pairs], "_tk") \
        .withColumn("_there", F.lit(True))
    cond = [batch[b] == keys[f"_tk{i}"] for i, (b, _) in enumerate(pairs)]
    joined = batch.join(keys, cond, "left")
    return joined.withColumn(name, F.col("_there").isNotNull()) \
        .drop("_there", *[f"_tk{i}" for i in range(len(pairs))])



def check_inserts(table: DataFrame, batch: DataFrame, key: list[str], seq: str = "seq",
                  not_null: list[str] = (), predicates: list[Column] = (),
                  domain: dict | None = None,
                  parents: list[tuple[DataFrame, list[tuple[str, str]]]] = ()) -> DataFrame:
    """Outcome per inserted row, checking in order: OTHER (domain limits),
    NOT_NULL (key columns included), CHECK predicates, UNIQUE (against the
    table and accepted lower-seq rows), FK_PARENT_MISSING."""
    flagged = batch
    fk_cols = []
    for i, (parent, pairs) in enumerate(parents):
        flagged = parent_missing(flagged, parent, pairs, f"_fk{i}")
        fk_cols.append(F.col(f"_fk{i}"))
    flagged = key_exists(flagged, table, [(k, k) for k in key], "_taken")
    before = []
    if domain:
        before.append((OTHER, check_domain(domain)))
    before.append((NOT_NULL, check_not_null(list(dict.fromkeys([*key, *not_null])))))
    if predicates:
        before.append((CHECK, any_of([check_predicate(p) for p in predicates])))
    checked = resolve_unique(flagged, key, seq, before, F.col("_taken"),
                             [(FK_PARENT_MISSING, any_of(fk_cols))] if fk_cols else [])
    return checked.drop("_taken", *[f"_fk{i}" for i in range(len(fk_cols))])


def check_deletes(table: DataFrame, batch: DataFrame, key: list[str],
                  children: list[tuple[DataFrame, list[tuple[str, str]]]] = ()) -> DataFrame:
    """Outcome per deleted key: not_found, FK_CHILD_EXISTS when a child row
    references it, else accepted."""
    flagged = key_exists(batch, table, [(k, k) for k in key], "_present")
    child_cols = []
    for i, (child, pairs) in enumerate(children):
        flagged = children_exist(flagged, child, pairs, f"_ch{i}")
        child_cols.append(F.col(f"_ch{i}"))
    outcome = first_code([("not_found", ~F.col("_present")), (FK_CHILD_EXISTS, any_of(child_cols))])
    return flagged.withColumn("outcome", outcome) \
        .drop("_present", *[f"_ch{i}" for i in range(len(child_cols))])


def check_updates(table: DataFrame, batch: DataFrame, key: list[str],
                  parents: list[tuple[DataFrame, list[tuple[str, str]]]] = ()) -> DataFrame:
    """Outcome per update: not_found, FK_PARENT_MISSING for a new reference
    without a parent, else accepted."""
    flagged = key_exists(batch, table, [(k, k) for k in key], "_present")
    fk_cols = []
    for i, (parent, pairs) in enumerate(parents):
        flagged = parent_missing(flagged, parent, pairs, f"_fk{i}")
        fk_cols.append(F.col(f"_fk{i}"))
    outcome = first_code([("not_found", ~F.col("_present")), (FK_PARENT_MISSING, any_of(fk_cols))])
    return flagged.withColumn("outcome", outcome) \
        .drop("_present", *[f"_fk{i}" for i in range(len(fk_cols))])
