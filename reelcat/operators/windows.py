"""Row numbering and run lengths.

An unpartitioned window runs in a single task, so it serves only where the
caller knows that there are few rows.  Others are numbered through range partitions: they are put in order once, saved, counted per
partition, and every partition's rows are offset by the sizes of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.functions.text import col_of
from reelcat.session import materialize

#: Bits below the partition number in Spark's increasing row ids.
LOCAL_BITS = 33

#: Rows that one task may put in order.
TASK_ROWS = 1_000_000


def number_rows(df: DataFrame, order: list[Column], name: str = "position", at_most: int | None = None) -> DataFrame:
    """Add a global 1-based position in ``order`` (which should end in a
    unique key).  The query behind ``df`` runs now and its rows are saved, so
    neither counting nor reading them runs it again.  If ``df`` is known to have
    ``at_most`` so many rows, and one task can sort them, nothing is saved."""
    if at_most is not None and at_most <= TASK_ROWS:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    placed = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("_id", F.monotonically_increasing_id())) \
        .withColumn("_part", F.shiftright("_id", LOCAL_BITS))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: a small, bounded broadcast
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_id").bitwiseAND((1 << LOCAL_BITS) - 1)
    return placed.join(F.broadcast(offsets), "_part") \
        .withColumn(name, (F.col("_offset") + local + 1).cast("bigint")).drop("_part", "_id", "_offset")


def number_in_group(df: DataFrame, by: list[str], order: list[Column], name: str) -> DataFrame:
    """1-based position within each group of ``by``: the position among all
    rows less that of the group's first row, so a hot group is spread over
    many tasks."""
    numbered = number_rows(df, [*[F.col(b) for b in by], *order], "_number")
    firsts = numbered.groupBy(*[F.col(b).alias(f"_by{i}") for i, b in enumerate(by)]) \
        .agg(F.min("_number").alias("_first"))
    same = [numbered[b].eqNullSafe(firsts[f"_by{i}"]) for i, b in enumerate(by)]
    return numbered.join(firsts, same) \
        .withColumn(name, (F.col("_number") - F.col("_first") + 1).cast("int")) \
        .drop("_number", "_first", *[f"_by{i}" for i in range(len(by))])


def run_spans(df: DataFrame, by: list[str], position: str, value: Column | str,
              name: str) -> DataFrame:
    """Mark runs of equal consecutive values within each group, in order of
    the integer ``position``: on the first row of a run, ``name`` is the
    run's length; on its other rows, NULL.

    The length is the distance to the next run's first position (or to the
    end of the group), so every window shares one partitioning and the whole
    computation needs a single shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col(position))
    v = col_of(value)
    prev = F.lag(v).over(w)
    is_start = (F.row_number().over(w) == 1) | ~v.eqNullSafe(prev)
    flagged = df.withColumn("_start", is_start)
    # backwards, so that each row adds to a running minimum
    later = Window.partitionBy(*by).orderBy(F.col(position).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    next_start = F.min(F.when(F.col("_start"), F.col(position))).over(later)
    end = F.max(F.col(position)).over(Window.partitionBy(*by)) + 1
    span = F.when(F.col("_start"), F.coalesce(next_start, end) - F.col(position)).cast("int")
    return flagged.withColumn(name, span).drop("_start")


def number_runs(df: DataFrame, by: list[str], segment: str | None, order: list[str], value: str,
                name: str = "run") -> DataFrame:
    """Number the runs of equal neighbouring values (NULL equals NULL) within
    each group from 1.  Rows are in ascending order of ``segment``, then of
    ``order``; the columns in ``by`` and ``segment`` hold no NULL.

    Runs are found within each segment (a year, say) and joined at the seams, for
    which one row per segment is enough, so a large group is spread over as many
    tasks as it has segments.  Without ``segment``, a group is numbered in one task and
    rows are shuffled only once."""
    if segment is None:
        along = Window.partitionBy(*by).orderBy(*order)
        opens = (F.row_number().over(along) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(along))
        so_far = F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0))
        return df.withColumn("_new", opens.cast("int")).withColumn(name, so_far.cast("bigint")).drop("_new")
    inside = Window.partitionBy(*by, segment).orderBy(*order)
    changes = (F.row_number().over(inside) > 1) & ~F.col(value).eqNullSafe(F.lag(value).over(inside))
    marked = df.withColumn("_new", changes.cast("int"))
    place = F.struct(*order)
    seams = marked.groupBy(*by, segment).agg(
        F.min_by(F.struct(value), place).alias("_first"), F.max_by(F.struct(value), place).alias("_last"),
        F.sum("_new").alias("_inner"))
    along = Window.partitionBy(*by).orderBy(segment)
    seams = seams.withColumn("_opens", (~F.col("_first").eqNullSafe(F.lag("_last").over(along))).cast("int"))
    earlier = F.sum(F.col("_inner") + F.col("_opens")).over(along.rowsBetween(Window.unboundedPreceding, -1))
    seams = seams.select(*by, segment, (F.coalesce(earlier, F.lit(0)) + F.col("_opens")).alias("_at_start"))
    so_far = F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return marked.join(seams, [*by, segment]) \
        .withColumn(name, (F.col("_at_start") + so_far).cast("bigint")).drop("_new", "_at_start")
