"""Checks on change batches before they are applied: the movie form's update
actions on their own, and rows that arrived late (submitted before a row
with a lower seq), which a feed applied in seq order would apply out of
submission order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.constraints import key_exists
from reelcat.plans.movies import check_movie_rows, movie_actions
from reelcat.sources.catalog import Catalog


def check_movie_updates(cat: Catalog, movie_changes: DataFrame) -> DataFrame:
    """(seq, title, year, outcome) per update action: not_found when no movie
    has the key, else OTHER (form limits) or FK_PARENT_MISSING (unknown
    studio or producer), else accepted."""
    updates = movie_actions(movie_changes, "update")
    present = key_exists(updates, cat.movie, [("title", "title"), ("year", "year")], "_present")
    checked = check_movie_rows(present, cat.movie, cat.studio, cat.movieexec, unique=False)
    outcome = F.when(~F.col("_present"), F.lit("not_found")).otherwise(F.col("outcome"))
    return checked.select("seq", "title", "year", outcome.alias("outcome"))


CHECK_MOVIE_UPDATES_SQL = """
with u as (
  select seq, title, year, nullif(studioname, '') as studioname, producerno, length
  from movie_changes where action = 'update'
)
select u.seq, u.title, u.year,
  case when not exists (select 1 from movie m where m.title = u.title and m.year = u.year)
         then 'not_found'
       when length(u.title) > 100 or length(u.studioname) > 50
         or u.year not between 1900 and 2025 or u.length not between 50 and 300 then 'OTHER'
       when (u.studioname is not null and not exists (select 1 from studio s where s.name = u.studioname))
         or (u.producerno is not null
             and not exists (select 1 from movieexec e where e.certno = u.producerno))
         then 'FK_PARENT_MISSING'
       else 'accepted' end as outcome
from u
"""

#: The change batches and the column holding each row's submission time.
BATCH_TIMES = {
    "star_batch": "submitted_at",
    "movie_changes": "submitted_at",
    "exec_changes": "submitted_at",
    "credit_batch": "submitted_at",
    "payroll_changes": "changed_at",
}


def late_rows(batch: DataFrame, name: str, time_col: str) -> DataFrame:
    """Rows submitted before the latest submission among lower seqs.

    The running maximum over seq order is computed in seq-range buckets:
    inside each bucket in parallel, then across the buckets' maxima (one row
    per bucket), so no single task sees the whole batch.  Re-delivered copies
    (same seq) count once.
    """
    rows = batch.select("seq", F.col(time_col).alias("t")).dropDuplicates(["seq"]) \
        .withColumn("_b", F.shiftright(F.col("seq"), 16))
    within = rows.withColumn("_inside", F.max("t").over(
        Window.partitionBy("_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)))
    tops = rows.groupBy("_b").agg(F.max("t").alias("_top"))
    before = tops.select("_b", F.max("_top").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    joined = within.join(F.broadcast(before), "_b")
    latest = F.greatest(F.col("_inside"), F.col("_earlier"))
    return joined.withColumn("latest_before", latest).filter(F.col("t") < F.col("latest_before")) \
        .select(F.lit(name).alias("batch"), "seq", F.col("t").alias("submitted_at"), "latest_before",
                (F.timestamp_diff("MICROSECOND", F.col("t"), F.col("latest_before")) / 3.6e9)
                .alias("hours_early"))


def late_changes(batches: dict[str, DataFrame]) -> DataFrame:
    """Late rows of every change batch."""
    return reduce(DataFrame.unionByName,
                  [late_rows(df, name, BATCH_TIMES[name]) for name, df in batches.items()])


LATE_CHANGES_SQL = "\nunion all\n".join(f"""
select '{name}' as batch, seq, t as submitted_at, latest_before,
       (epoch_us(latest_before) - epoch_us(t)) / 3.6e9 as hours_early
from (
  select seq, t, max(t) over (order by seq rows between unbounded preceding and 1 preceding)
         as latest_before
  from (select seq, any_value({col}) as t from {name} group by seq)
) where t < latest_before""" for name, col in BATCH_TIMES.items())
