"""Data-quality reports: people in two roles, uncredited movies, dangling
references, repeated credits, missing and blank values, and key checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcat.sources import schemas
from reelcat.sources.catalog import Catalog

#: Text that is empty or only white space, Unicode white space included.
BLANK_PATTERN = r"(?U)^\s*$"


def execs_who_act(cat: Catalog) -> DataFrame:
    """Executives whose name is credited in starsin (exact match), with the
    number of such credits and whether a star has that name."""
    credits = cat.starsin.groupBy("starname").agg(F.count(F.lit(1)).alias("credits"))
    stars = cat.moviestar.select(F.col("name").alias("_star")).withColumn("is_star", F.lit(True))
    execs = cat.movieexec.filter(F.col("name").isNotNull()).select("certno", "name")
    joined = execs.join(credits, execs["name"] == credits["starname"]) \
        .join(stars, F.col("name") == F.col("_star"), "left")
    return joined.select("certno", "name", "credits",
                         F.coalesce(F.col("is_star"), F.lit(False)).alias("is_star"))


EXECS_WHO_ACT_SQL = """
select e.certno, e.name, c.credits,
       exists (select 1 from moviestar s where s.name = e.name) as is_star
from movieexec e
join (select starname, count(*) as credits from starsin group by 1) c on c.starname = e.name
"""


def movies_without_cast(cat: Catalog) -> DataFrame:
    """Movies that no starsin row credits (by exact title and year)."""
    credited = cat.starsin.select("movietitle", "movieyear")
    return cat.movie.join(credited, (cat.movie["title"] == credited["movietitle"])
                          & (cat.movie["year"] == credited["movieyear"]), "left_anti") \
        .select("title", "year", "studioname")


MOVIES_WITHOUT_CAST_SQL = """
select m.title, m.year, m.studioname from movie m
where not exists (select 1 from starsin s where s.movietitle = m.title and s.movieyear = m.year)
"""


def _dangling(fk: str, child: DataFrame, child_cols: list[str], parent: DataFrame,
              parent_cols: list[str]) -> DataFrame:
    # counted per key first, so a hot parent costs one row rather than one per child
    refs = child.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])) \
        .groupBy(*child_cols).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(*[F.col(p).alias(f"_p{i}") for i, p in enumerate(parent_cols)]).distinct() \
        .withColumn("_found", F.lit(True))
    joined = refs.join(keys, [refs[c] == keys[f"_p{i}"] for i, c in enumerate(child_cols)], "left")
    missing = F.col("_found").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).alias("dangling_rows"),
        F.count(F.when(missing, F.lit(1))).alias("dangling_values"),
    ).select(F.lit(fk).alias("fk"), "child_rows", "dangling_rows", "dangling_values")


def dangling_references(cat: Catalog) -> DataFrame:
    """Per catalog reference: rows with a non-NULL reference, those matching
    no parent, and the distinct dangling values."""
    parts = [
        _dangling("movie.studioname", cat.movie, ["studioname"], cat.studio, ["name"]),
        _dangling("movie.producerno", cat.movie, ["producerno"], cat.movieexec, ["certno"]),
        _dangling("studio.presno", cat.studio, ["presno"], cat.movieexec, ["certno"]),
        _dangling("starsin.movie", cat.starsin, ["movietitle", "movieyear"], cat.movie,
                  ["title", "year"]),
        _dangling("starsin.starname", cat.starsin, ["starname"], cat.moviestar, ["name"]),
    ]
    return reduce(DataFrame.unionByName, parts)


DANGLING_REFERENCES_SQL = """
select 'movie.studioname' as fk, count(*) as child_rows,
       count(*) filter (where s.name is null) as dangling_rows,
       count(distinct case when s.name is null then m.studioname end) as dangling_values
from movie m left join studio s on s.name = m.studioname where m.studioname is not null
union all
select 'movie.producerno', count(*), count(*) filter (where e.certno is null),
       count(distinct case when e.certno is null then m.producerno end)
from movie m left join movieexec e on e.certno = m.producerno where m.producerno is not null
union all
select 'studio.presno', count(*), count(*) filter (where e.certno is null),
       count(distinct case when e.certno is null then s.presno end)
from studio s left join movieexec e on e.certno = s.presno where s.presno is not null
union all
select 'starsin.movie', count(*), count(*) filter (where not exists (
         select 1 from movie m where m.title = si.movietitle and m.year = si.movieyear)),
       (select count(*) from (select distinct movietitle, movieyear from starsin x
          where not exists (select 1 from movie m where m.title = x.movietitle and m.year = x.movieyear)))
from starsin si
union all
select 'starsin.starname', count(*), count(*) filter (where not exists (
         select 1 from moviestar ms where ms.name = si.starname)),
       (select count(distinct starname) from starsin x
          where not exists (select 1 from moviestar ms where ms.name = x.starname))
from starsin si
"""


def duplicate_credits(cat: Catalog) -> DataFrame:
    """Credits (title, year, star) recorded in two or more starsin rows."""
    return cat.starsin.groupBy("movietitle", "movieyear", "starname") \
        .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


DUPLICATE_CREDITS_SQL = """
select movietitle, movieyear, starname, count(*) as copies
from starsin group by 1, 2, 3 having count(*) >= 2
"""


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """One row per column: rows, NULLs, and blank texts (empty or only white
    space).  One aggregation pass over the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"))
        if field.dataType.simpleString() == "string":
            aggs.append(F.count(F.when(c.rlike(BLANK_PATTERN), 1)).alias(f"_b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"_b{i}"))
    one = df.agg(*aggs)
    cols = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                              F.col(f"_b{i}").alias("blanks"))
                     for i, f in enumerate(df.schema.fields)])
    return one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(cols)) \
        .select("table_name", "column_name", "rows", F.col("nulls").cast("bigint"),
                F.col("blanks").cast("bigint"))


def null_profile(cat: Catalog) -> DataFrame:
    """Missing and blank values in every column of the five catalog tables."""
    return reduce(DataFrame.unionByName,
                  [column_profile(name, df) for name, df in cat.tables().items()])


def _blank_sql(table: str, column: str, text: bool) -> str:
    blank = (f"count(*) filter (where regexp_full_match({column}, "
             "'[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*'))"
             if text else "0")
    return (f"select '{table}' as table_name, '{column}' as column_name, count(*) as rows, "
            f"count(*) filter (where {column} is null) as nulls, {blank} as blanks from {table}")


NULL_PROFILE_SQL = "\nunion all\n".join(
    _blank_sql(t, f.name, f.dataType.simpleString() == "string")
    for t, s in schemas.CATALOG.items() for f in s.fields)


def key_report(cat: Catalog) -> DataFrame:
    """Per table: rows, rows with a NULL key column, and rows whose complete
    key occurs in two or more rows (each such row counted)."""
    parts = []
    for name, df in cat.tables().items():
        key = schemas.KEYS[name]
        has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                       F.max(has_null).alias("_null"))
        parts.append(per_key.agg(
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("_null"), F.col("_n")).otherwise(0)).alias("null_key_rows"),
            F.sum(F.when(~F.col("_null") & (F.col("_n") >= 2), F.col("_n")).otherwise(0))
            .alias("dup_key_rows"),
        ).select(F.lit(name).alias("table_name"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ["rows", "null_key_rows", "dup_key_rows"]]))
    return reduce(DataFrame.unionByName, parts)


def _key_sql(table: str, key: list[str]) -> str:
    k = ", ".join(key)
    nulls = " or ".join(f"{c} is null" for c in key)
    return (f"select '{table}' as table_name, count(*) as rows, "
            f"count(*) filter (where {nulls}) as null_key_rows, "
            f"coalesce((select sum(n) from (select count(*) as n from {table} "
            f"where not ({nulls}) group by {k} having count(*) >= 2)), 0) as dup_key_rows "
            f"from {table}")


LOAD_CATALOG_SQL = "\nunion all\n".join(_key_sql(t, k) for t, k in schemas.KEYS.items())
