"""Joins: lookups with defaults, child counts, semi/anti probes, keyword
theta joins and the "strictly later" range count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def join_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], how: str) -> DataFrame:
    cond = [left[a] == right[b] for a, b in pairs]
    return left.join(right, cond, how)


def lookup_default(df: DataFrame, dim: DataFrame, on: tuple[str, str], value: str, out: str,
                   default: str | None = "Unknown") -> DataFrame:
    """Add ``out`` = dim.value of the dim row whose key equals df's key, or
    ``default`` when there is none.  A matched NULL stays NULL.  The lookup
    fails if a key that is looked up has several dim rows."""
    left_key, dim_key = on
    small = dim.groupBy(F.col(dim_key).alias("_lk")).agg(F.first(value).alias("_lv"), F.count(F.lit(1)).alias("_rows"))
    joined = df.join(small, df[left_key] == small["_lk"], "left")
    repeated = F.raise_error(F.concat(F.lit(f"{dim_key} has several rows with the value "), F.col("_lk").cast("string")))
    return joined.withColumn(out, F.when(F.col("_rows").isNull(), F.lit(default))
                             .when(F.col("_rows") > 1, repeated.cast("string"))
                             .otherwise(F.col("_lv"))).drop("_lk", "_lv", "_rows")


def child_count(parent: DataFrame, child: DataFrame, pairs: list[tuple[str, str]],
                name: str) -> DataFrame:
    """Correlated count(*) of child rows per parent; 0 when there are none.
    Children are counted before the join (map-side partial counts), so a hot
    parent costs one row per task rather than one row per child."""
    child_keys = [c for _, c in pairs]
    counts = child.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in child_keys])) \
        .groupBy(*child_keys).agg(F.count(F.lit(1)).alias("_n"))
    counts = counts.select(*[F.col(c).alias(f"_ck{i}") for i, c in enumerate(child_keys)], "_n")
    cond = [parent[p] == counts[f"_ck{i}"] for i, (p, _) in enumerate(pairs)]
    joined = parent.join(counts, cond, "left")
    return joined.withColumn(name, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")) \
        .drop("_n", *[f"_ck{i}" for i in range(len(pairs))])


def join_semi(df: DataFrame, other: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows of df with at least one match in other (EXISTS)."""
    return join_on(df, other, pairs, "left_semi")


def join_anti(df: DataFrame, other: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows of df with no match in other (NOT EXISTS)."""
    return join_on(df, other, pairs, "left_anti")


def matching_keys(table: DataFrame, table_cols: list[str], probe: DataFrame, probe_cols: list[str],
                  prefix: str) -> DataFrame:
    """The distinct keys of ``table`` that some ``probe`` row has, as columns
    ``<prefix>0, <prefix>1, ...``.

    The table is first semi-joined to the probe's keys, so checking a change
    batch against a large table never takes the distinct of the whole table:
    only matching keys reach the aggregation (and Spark broadcasts the probe
    side when its estimated size is under the broadcast threshold)."""
    names = [f"{prefix}{i}" for i in range(len(table_cols))]
    keys = table.select(*[F.col(c).alias(n) for c, n in zip(table_cols, names)])
    wanted = probe.select(*[F.col(c).alias(n) for c, n in zip(probe_cols, names)])
    return keys.join(wanted, names, "left_semi").distinct()


def anti_by_keys(df: DataFrame, table: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of a (small) ``df`` whose key ``cols`` is not a key of a large
    ``table`` (same column names): the table is restricted to the matching
    keys first, so the anti join never shuffles the whole table."""
    present = matching_keys(table, cols, df, cols, "_ak")
    return df.join(present, [df[c] == present[f"_ak{i}"] for i, c in enumerate(cols)], "left_anti")


def exists_flag(df: DataFrame, other: DataFrame, pairs: list[tuple[str, str]], name: str) -> DataFrame:
    """Add a boolean ``name``: does df's key occur in other?"""
    keys = matching_keys(other, [b for _, b in pairs], df, [a for a, _ in pairs], "_ek") \
        .withColumn("_hit", F.lit(True))
    cond = [df[a] == keys[f"_ek{i}"] for i, (a, _) in enumerate(pairs)]
    joined = df.join(keys, cond, "left")
    return joined.withColumn(name, F.coalesce(F.col("_hit"), F.lit(False))) \
        .drop("_hit", *[f"_ek{i}" for i in range(len(pairs))])


#: Up to so many keywords, each text is compared with all of them.
FEW_KEYWORDS = 100
#: Letters of the groups by which texts meet a longer list of keywords.
GROUP_LETTERS = 3


def letter_groups(text: Column, size: int) -> Column:
    """The distinct groups of ``size`` neighbouring characters in a text."""
    starts = F.filter(F.sequence(F.lit(0), F.char_length(text) - size + 1), lambda i: i > 0)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(size))))


def join_keywords(df: DataFrame, text: str, keywords: DataFrame, keyword: str) -> DataFrame:
    """Theta join of rows to a keyword list: a row matches each keyword its
    lower-cased text contains literally.  A short list, which is counted, is
    broadcast and the table only streamed.  Otherwise a keyword meets only the texts
    that have its rarest group of letters, and is then looked for in them."""
    found = F.instr(F.lower(df[text]), F.lower(keywords[keyword])) > 0
    if keywords.limit(FEW_KEYWORDS + 1).count() <= FEW_KEYWORDS:
        return df.join(F.broadcast(keywords), found, "inner")

    listed = keywords.filter(F.col(keyword).isNotNull()).withColumn("_size", F.least(F.char_length(F.lower(keyword)), F.lit(GROUP_LETTERS)))
    sizes = [r[0] for r in listed.select("_size").distinct().collect()]  # at most four
    parts = [df.join(keywords.limit(0), found, "inner")]  # the columns, if there is no keyword at all
    for size in sizes:
        words = listed.filter(F.col("_size") == size).drop("_size")
        if size == 0:  # every text contains the empty keyword
            parts.append(df.filter(F.col(text).isNotNull()).withColumn("_all", F.lit(0)).join(words.withColumn("_all", F.lit(0)), "_all").drop("_all"))
            continue
        texts = df.withColumn("_group", F.explode(letter_groups(F.lower(text), size)))
        common = texts.groupBy("_group").agg(F.count(F.lit(1)).alias("_texts"))
        lower = F.lower(F.col(keyword))
        rarest = words.select(lower.alias("_word")).distinct() \
            .select("_word", F.explode(letter_groups(F.col("_word"), size)).alias("_group")).join(common, "_group", "left") \
            .groupBy("_word").agg(F.min(F.struct(F.coalesce("_texts", F.lit(0)).alias("n"), "_group")).alias("_r")) \
            .select("_word", F.col("_r._group").alias("_group"))
        met = texts.join(words.join(rarest, lower == F.col("_word")), "_group")
        parts.append(met.filter(F.instr(F.lower(text), F.col("_word")) > 0).drop("_group", "_word"))
    return reduce(DataFrame.unionByName, parts)


def count_later(ref: DataFrame, date: str, group: str, probes: DataFrame | None = None,
                probe_date: str | None = None, weight: str | None = None) -> DataFrame:
    """For every distinct date among ``ref`` (and ``probes``), the number of
    ``ref`` rows with a strictly later date, in total and per value of
    ``group`` (exact text; NULL is a value of its own).

    Returns (date, later, top_count, top_groups): top_groups lists every group
    value reaching the largest per-group count top_count, ascending with NULL
    last; empty (and top_count 0) when nothing is later.

    Instead of a quadratic inequality join, rows are counted per date and group,
    and each group's running count goes back from its latest date.  The largest of
    these counts over all later dates is the top count of a date, and the groups
    that have reached it by then are its top groups.  Groups are rows, however many
    there are; the one window over all rows holds one row per calendar day.
    With ``weight``, each ``ref`` row stands for that many rows (a table
    already counted per date and group).
    """
    counts = ref.filter(F.col(date).isNotNull()).groupBy(F.col(date).alias("_d"), F.col(group).alias("_g")) \
        .agg(F.sum(F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_n"))
    back = Window.partitionBy("_g").orderBy(F.col("_d").desc()).rowsBetween(Window.unboundedPreceding, 0)
    reached = counts.withColumn("_c", F.sum("_n").over(back))
    days = reached.select("_d", "_n", "_c")
    if probes is not None:
        zero = F.lit(0).cast("bigint")
        days = days.unionByName(probes.filter(F.col(probe_date).isNotNull())
                                .select(F.col(probe_date).alias("_d"), zero.alias("_n"), zero.alias("_c")))
    after = Window.orderBy(F.col("_d").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.groupBy("_d").agg(F.sum("_n").alias("_n"), F.max("_c").alias("_c")).select(
        "_d", F.coalesce(F.sum("_n").over(after), F.lit(0)).cast("bigint").alias("later"),
        F.coalesce(F.max("_c").over(after), F.lit(0)).cast("bigint").alias("top_count"))
    winners = reached.select(F.col("_d").alias("_at"), "_g", "_c")
    joined = days.join(winners, (F.col("top_count") == F.col("_c")) & (F.col("_at") > F.col("_d")), "left")
    # a missing group value is wrapped, so that it is collected too
    groups = F.collect_list(F.when(F.col("_at").isNotNull(), F.struct(F.col("_g").cast("string").alias("g"))))
    return joined.groupBy("_d", "later", "top_count").agg(groups.alias("_w")).select(
        F.col("_d").alias(date), "later", "top_count",
        F.array_sort(F.transform("_w", lambda w: w["g"])).alias("top_groups"))
