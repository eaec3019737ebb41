"""A day of catalog changes run as one restartable pipeline.

Steps run in order, each reading the tables the previous one wrote:
executive updates, movie form actions, star inserts, credit inserts.  Every
step writes its changed tables once, below a run folder named by the run's
inputs and parameters; a restarted run finds the finished steps' tables and
redoes none of them.
"""

from __future__ import annotations

import datetime as dt
import functools
import hashlib
import pathlib
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.plans import execs, movies, nested, stars, starplays
from reelcat.sources import schemas, store
from reelcat.sources.catalog import Catalog

@functools.cache
def code_digest() -> str:
    """A digest of this library's source: run folders are named with it, so
    a run resumes only from steps written by the same code."""
    root = pathlib.Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for path in sorted(root.rglob("*.py")):
        digest.update(path.relative_to(root).as_posix().encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]


def run_id(*parts) -> str:
    """Name of a run folder: the run's inputs and parameters, and the code."""
    return parts_id(code_digest(), *parts)


def parts_id(*parts) -> str:
    return hashlib.sha1("|".join(map(str, parts)).encode()).hexdigest()[:16]


def run_step(spark: SparkSession, root: str, step: str, names: list[str],
             build: Callable[[], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """The tables a step writes: built and written only if some is missing,
    then read back from the files (which also cuts the lineage)."""
    folders = {n: f"{root}/{step}/{n}" for n in names}
    if any(store.latest_version(spark, f) is None for f in folders.values()):
        tables = build()
        for n, folder in folders.items():
            if store.latest_version(spark, folder) is None:
                store.write_version(tables[n].to(schemas.CATALOG[n]), folder)
    return {n: store.read_latest(spark, f, schemas.CATALOG[n]) for n, f in folders.items()}


def run_change_day(spark: SparkSession, cat: Catalog, batches: dict[str, DataFrame], root: str,
                   now: dt.datetime, seed: int) -> Catalog:
    """Apply the day's batches; returns the catalog after the last step."""
    def exec_step():
        new_execs, new_studio = execs.update_execs(cat, batches["exec_changes"], seed)
        return {"movieexec": new_execs.select(*execs.EXEC_COLUMNS), "studio": new_studio}

    cat = cat.with_tables(**run_step(spark, root, "update_execs", ["studio", "movieexec"], exec_step))

    cat = cat.with_tables(**run_step(
        spark, root, "manage_movies", ["movie"],
        lambda: {"movie": movies.manage_movies(cat, batches["movie_changes"], seed)[0]}))

    cat = cat.with_tables(**run_step(
        spark, root, "insert_stars", ["moviestar"],
        lambda: {"moviestar": stars.insert_stars(cat.moviestar, batches["star_batch"], now, seed)
                 .select(*stars.STAR_COLUMNS)}))

    def credit_step():
        added_movies, added_stars, added_credits, _ = starplays.insert_starplays(
            cat, batches["credit_batch"], now, seed)
        return {
            "movie": cat.movie.unionByName(added_movies.select(*movies.MOVIE_COLUMNS)),
            "moviestar": cat.moviestar.unionByName(added_stars.select(*stars.STAR_COLUMNS)),
            "starsin": cat.starsin.unionByName(added_credits.select(*starplays.CREDIT_COLUMNS)),
        }

    return cat.with_tables(**run_step(spark, root, "insert_starplays",
                                      ["movie", "moviestar", "starsin"], credit_step))


def table_sizes(cat: Catalog) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in cat.tables().items()])


def refresh_nested(spark: SparkSession, cat: Catalog, root: str, seed: int) -> DataFrame:
    """Rebuild both nested tables from the (changed) catalog and report, per
    table, its rows and nested entries."""
    studioinfo = store.replace_table(nested.build_studio_info(cat, seed), f"{root}/studioinfo",
                                     schemas.STUDIOINFO)
    execinfo = store.replace_table(nested.build_exec_info(cat, seed), f"{root}/movieexecinfo",
                                   schemas.MOVIEEXECINFO)
    return studioinfo.agg(F.count(F.lit(1)).alias("rows"),
                          F.sum(F.size("movies")).alias("movies"),
                          F.sum(F.size("stars")).alias("stars")) \
        .select(F.lit("studioinfo").alias("table_name"), "rows",
                F.col("movies").alias("movie_entries"), F.col("stars").alias("other_entries")) \
        .unionByName(execinfo.agg(F.count(F.lit(1)).alias("rows"),
                                  F.sum(F.size("movies")).alias("movies"),
                                  F.sum(F.size("studios")).alias("studios"))
                     .select(F.lit("movieexecinfo").alias("table_name"), "rows",
                             F.col("movies").alias("movie_entries"),
                             F.col("studios").alias("other_entries")))


def table_diff(name: str, before: DataFrame, after: DataFrame, key: list[str]) -> DataFrame:
    """One row: rows before and after, and rows added, removed and changed.

    Rows are compared by key with multiplicities (a key held by n rows counts
    n times), so repeated rows and keyless tables are handled alike: with
    the whole row as the key nothing is ever "changed".  Each side is counted
    per key before the join, so a hot key costs one row per task.
    """
    others = [c for c in before.columns if c not in key]
    state = F.struct(*[F.col(c) for c in others]) if others else F.lit(None)

    def counted(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy(*key).agg(F.count(F.lit(1)).alias(f"_{tag}n"),
                                    F.max(F.xxhash64(state)).alias(f"_{tag}h"),
                                    F.min(F.xxhash64(state)).alias(f"_{tag}l"))

    b, a = counted(before, "b"), counted(after, "a")
    cond = [b[k].eqNullSafe(a[k]) for k in key]
    both = b.join(a, cond, "full")
    nb, na = F.coalesce(F.col("_bn"), F.lit(0)), F.coalesce(F.col("_an"), F.lit(0))
    differs = (F.col("_bn").isNotNull() & F.col("_an").isNotNull()
               & ((F.col("_bh") != F.col("_ah")) | (F.col("_bl") != F.col("_al"))))
    return both.agg(
        F.sum(nb).alias("rows_before"), F.sum(na).alias("rows_after"),
        F.sum(F.greatest(na - nb, F.lit(0))).alias("added"),
        F.sum(F.greatest(nb - na, F.lit(0))).alias("removed"),
        F.sum(F.when(differs, F.least(na, nb)).otherwise(0)).alias("changed"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ["rows_before", "rows_after", "added", "removed", "changed"]])


def catalog_diff(before: Catalog, after: Catalog) -> DataFrame:
    """Per catalog table, how a run of changes altered it."""
    keys = {"studio": ["name"], "movieexec": ["certno"], "moviestar": ["name"],
            "movie": ["title", "year"], "starsin": ["movietitle", "movieyear", "starname"]}
    return reduce(DataFrame.unionByName, [
        table_diff(name, df, after.tables()[name].select(*df.columns), keys[name])
        for name, df in before.tables().items()])
