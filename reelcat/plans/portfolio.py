"""The executive portfolio grid: every executive with the studios they lead,
the movies they produce and the movies they act in, as aligned lines with
run spans (the row spans of a table that merges equal neighbouring cells)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.text import title_year
from reelcat.operators.windows import number_rows
from reelcat.sources.catalog import Catalog

#: Shown on every line of a list that is empty ("none").
NONE_MARK = "없음"

LINE_BLOCK = 10_000


def align_list(items: Column, length: Column, empty: str = NONE_MARK) -> Column:
    """Bring a list to ``length`` entries: an empty list repeats ``empty``, a
    one-item list repeats its item, a longer list is padded with ''."""
    n = F.size(items)
    return (F.when(n == 0, F.array_repeat(F.lit(empty), length))
            .when(n == 1, F.array_repeat(F.element_at(items, 1), length))
            .otherwise(F.concat(items, F.array_repeat(F.lit(""), length - n))))


def _numbered(items: DataFrame, owner: str, order: list[Column], value: Column,
              split: Column) -> tuple[DataFrame, DataFrame]:
    """(owner, pos, value, run): the owner's entries numbered from 0 in order,
    and on the first of equal entries their number; plus the size, first and
    last entry of each (owner, split) part.

    The lists are sorted on keys that determine the entry, so equal entries
    are adjacent: they are counted first, and the running sum of the counts
    gives each its place.  Sums run inside (owner, split) parts in parallel and
    are offset by the sizes of the owner's earlier parts, so a prolific owner is
    spread over many tasks.
    """
    keys = [f"_o{i}" for i in range(len(order))]
    counted = items.filter(F.col(owner).isNotNull()).groupBy(
        F.col(owner).alias("owner"), split.alias("_split"), *[o.alias(k) for o, k in zip(order, keys)],
        value.alias("value")).agg(F.count(F.lit(1)).alias("_copies"))
    sizes = counted.groupBy("owner", "_split").agg(
        F.sum("_copies").alias("_size"), F.min_by("value", F.struct(*keys)).alias("_one"),
        F.max_by("value", F.struct(*keys)).alias("_last"))
    offsets = sizes.select(F.col("owner").alias("_ow"), F.col("_split").alias("_sp"), F.coalesce(
        F.sum("_size").over(Window.partitionBy("owner").orderBy("_split")
                            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    earlier = Window.partitionBy("owner", "_split").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    local = counted.withColumn("_before", F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
    joined = local.join(offsets, (local["owner"] == offsets["_ow"])
                        & local["_split"].eqNullSafe(offsets["_sp"]))
    entries = joined.withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1))).select(
        "owner", (F.col("_off") + F.col("_before") + F.col("_copy")).cast("int").alias("pos"), "value",
        F.when(F.col("_copy") == 0, F.col("_copies")).cast("int").alias("run"))
    return entries, sizes


def _list_summary(sizes: DataFrame, tag: str) -> DataFrame:
    """Per owner, from its parts: list size, its only entry (when it has one)
    and its last entry."""
    return sizes.groupBy("owner").agg(
        F.sum("_size").alias(f"{tag}_n"),
        F.first("_one").alias(f"{tag}_one"),
        F.max_by("_last", "_split").alias(f"{tag}_last"))


def _grid_column(grid: DataFrame, runs: DataFrame, key: str, tag: str, out: str) -> DataFrame:
    """Add ``out`` and ``out_span`` for one list to the grid lines."""
    r = runs.select(F.col("owner").alias("_ow"), F.col("pos").alias("_pos"),
                    F.col("value").alias("_val"), F.col("run").alias("_run"))
    joined = grid.join(r, (grid[key] == r["_ow"]) & (grid["line"] == r["_pos"]), "left")
    n, L, line = F.coalesce(F.col(f"{tag}_n"), F.lit(0)), F.col("_L"), F.col("line")
    entry = (F.when(n == 0, F.lit(NONE_MARK)).when(n == 1, F.col(f"{tag}_one"))
             .otherwise(F.coalesce(F.col("_val"), F.lit(""))))
    # a last run of '' entries continues into the '' padding
    merged = (F.col(f"{tag}_last") == F.lit("")) & (L > n)
    span = (F.when(n <= 1, F.when(line == 0, L))
            .when(line < n, F.when(merged & (F.col("_val") == F.lit("")) & (line + F.col("_run") == n),
                                   F.col("_run") + L - n).otherwise(F.col("_run")))
            .when((line == n) & ~merged, L - n))
    return joined.withColumn(out, entry).withColumn(f"{out}_span", span.cast("int")) \
        .drop("_ow", "_pos", "_val", "_run")


def exec_portfolio(cat: Catalog) -> DataFrame:
    """One row per executive and grid line 0..L-1, L being the longest of the
    executive's three lists (at least 1): studios led by name, movies
    produced and movies acted in (credits under the executive's exact name,
    repeats kept) by year then title.  An empty list shows '없음' on every
    line, a one-entry list repeats its entry, a longer list is padded with
    ''.  Each ``*_span`` is the length of a run of equal consecutive entries
    on its first line, NULL on the run's other lines.

    The grid is built without per-executive lists: entries are numbered
    within their owner (split by year for prolific owners), and each grid
    line is joined to its entry on (owner, line), a key that is unique per
    line, so the lines of the busiest executive spread over all tasks.
    """
    execs = cat.movieexec.select("certno", "name", "address")
    ranked = number_rows(execs, [F.col("name").asc_nulls_last(), F.col("certno")], "rank")
    led = _numbered(cat.studio.filter(F.col("presno").isNotNull()), "presno", [F.col("name")],
                    F.col("name"), F.lit(0))
    made = _numbered(cat.movie.filter(F.col("producerno").isNotNull()), "producerno",
                     [F.col("year"), F.col("title")], title_year("title", "year"), F.col("year"))
    credits = cat.starsin.join(execs, cat.starsin["starname"] == execs["name"], "left_semi")
    acted = _numbered(credits, "starname", [F.col("movieyear"), F.col("movietitle")],
                      title_year("movietitle", "movieyear"), F.col("movieyear"))
    lists = {"studio": ("certno", led), "produced": ("certno", made), "acted": ("name", acted)}
    info = ranked
    for tag, (key, (items, sizes)) in lists.items():
        summary = _list_summary(sizes, tag).withColumnRenamed("owner", f"_{tag}_owner")
        info = info.join(summary, info[key] == summary[f"_{tag}_owner"], "left") \
            .drop(f"_{tag}_owner")
    size = F.greatest(*[F.coalesce(F.col(f"{t}_n"), F.lit(0)) for t in lists], F.lit(1))
    # lines are made in blocks, so that no executive needs one array of all lines
    block = F.explode(F.sequence(F.lit(0), F.col("_L") - 1, F.lit(LINE_BLOCK)))
    lines = F.sequence(F.col("_block"), F.least(F.col("_L"), F.col("_block") + LINE_BLOCK) - 1)
    grid = info.withColumn("_L", size.cast("int")).withColumn("_block", block) \
        .withColumn("line", F.explode(lines))
    for tag, (key, (items, _)) in lists.items():
        grid = _grid_column(grid, items, key, tag, tag)
    return grid.select("rank", "certno", "name", "address", F.col("line").cast("int"),
                       "studio", "studio_span", "produced", "produced_span", "acted", "acted_span")


def _aligned_sql(lst: str, out: str) -> str:
    return (f"case when len({lst}) = 0 then '없음' when len({lst}) = 1 then {lst}[1] "
            f"when line < len({lst}) then {lst}[line + 1] else '' end as {out}")


def _span_sql(c: str) -> str:
    return (f"case when {c}_start then count(*) over (partition by certno, {c}_run) end "
            f"as {c}_span")


EXEC_PORTFOLIO_SQL = f"""
with e as (
  select certno, name, address,
         row_number() over (order by name asc nulls last, certno) as rank
  from movieexec
), s as (
  select presno, list(name order by name) as l from studio where presno is not null group by presno
), p as (
  select producerno, list(title || '(' || cast(year as varchar) || ')' order by year, title) as l
  from movie where producerno is not null group by producerno
), a as (
  select starname,
         list(movietitle || '(' || cast(movieyear as varchar) || ')' order by movieyear, movietitle) as l
  from starsin group by starname
), j as (
  select e.*, coalesce(s.l, []::varchar[]) as sl, coalesce(p.l, []::varchar[]) as pl,
         coalesce(a.l, []::varchar[]) as al
  from e left join s on s.presno = e.certno left join p on p.producerno = e.certno
  left join a on a.starname = e.name
), k as (
  select *, unnest(range(greatest(len(sl), len(pl), len(al), 1))) as line from j
), g as (
  select rank, certno, name, address, cast(line as integer) as line,
         {_aligned_sql('sl', 'studio')}, {_aligned_sql('pl', 'produced')},
         {_aligned_sql('al', 'acted')}
  from k
), f as (
  select *,
         coalesce(studio is distinct from lag(studio) over w, true) as studio_start,
         coalesce(produced is distinct from lag(produced) over w, true) as produced_start,
         coalesce(acted is distinct from lag(acted) over w, true) as acted_start
  from g window w as (partition by certno order by line)
), r as (
  select *,
         sum(cast(studio_start as integer)) over w as studio_run,
         sum(cast(produced_start as integer)) over w as produced_run,
         sum(cast(acted_start as integer)) over w as acted_run
  from f window w as (partition by certno order by line rows unbounded preceding)
)
select rank, certno, name, address, line, studio, {_span_sql('studio')}, produced,
       {_span_sql('produced')}, acted, {_span_sql('acted')}
from r
"""
