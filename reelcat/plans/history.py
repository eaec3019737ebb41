"""The history of executives' records, readable as of any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcat.operators.changes import blanks_to_null

VALUES = ["name", "address", "networth"]
ENTRY = ["certno", *VALUES, "valid_from", "seq"]


def number_versions(entries: DataFrame) -> DataFrame:
    """Put the entries of each executive in order of effect and number those that
    change something.  An entry that changes nothing has no ``version``, but stays: a
    late change before it may give it one."""
    order = Window.partitionBy("certno").orderBy(F.col("valid_from").asc_nulls_first(), F.col("seq").asc_nulls_first())
    values = F.struct(*VALUES)
    changes = (F.row_number().over(order) == 1) | ~values.eqNullSafe(F.lag(values).over(order))
    marked = entries.withColumn("_changes", changes)
    number = F.sum(F.col("_changes").cast("int")).over(order)
    # the next entry that changes something ends a version
    later = order.rowsBetween(1, Window.unboundedFollowing)
    until = F.first(F.when(F.col("_changes"), F.struct("valid_from")), ignorenulls=True).over(later)["valid_from"]
    return marked.select(*ENTRY, F.when(F.col("_changes"), number.cast("int")).alias("version"),
                         F.when(F.col("_changes"), until).alias("valid_to"))


def start_history(movieexec: DataFrame) -> DataFrame:
    """Every executive with the first version: the record in the catalog."""
    return movieexec.select("certno", *VALUES, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                            F.lit(None).cast("bigint").alias("seq"), F.lit(1).alias("version"),
                            F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def extend_history(history: DataFrame, exec_changes: DataFrame) -> DataFrame:
    """Put a batch of changes where it belongs in a history, however late it came.
    Only the executives in the batch are numbered anew.  Changes for unknown
    executives are dropped, and those that the history already has count once."""
    batch = blanks_to_null(exec_changes).select("certno", *VALUES, F.col("submitted_at").alias("valid_from"), "seq")
    touched = history.join(batch.select("certno"), "certno", "left_semi")
    known = batch.join(history.select("certno").distinct(), "certno", "left_semi")
    fresh = known.join(touched.select("certno", "seq").filter("seq is not null"), ["certno", "seq"], "left_anti")
    return history.join(batch.select("certno"), "certno", "left_anti").unionByName(
        number_versions(touched.select(*ENTRY).unionByName(fresh.select(*ENTRY))))


def versions(history: DataFrame) -> DataFrame:
    """One row per executive and version."""
    return history.filter("version is not null").select(
        "certno", "version", *VALUES, "valid_from", "valid_to", "seq")


EXEC_HISTORY_SQL = """
with e as (
  select certno, name, address, networth, cast(null as timestamp) as valid_from, cast(null as bigint) as seq from movieexec
  union all
  select certno, nullif(name, ''), nullif(address, ''), networth, submitted_at, seq from exec_changes
  where certno in (select certno from movieexec)
), c as (
  select *, row_number() over w = 1 or name is distinct from lag(name) over w or address is distinct from lag(address) over w
              or networth is distinct from lag(networth) over w as changes
  from e window w as (partition by certno order by valid_from nulls first, seq nulls first)
)
select certno, cast(row_number() over v as integer) as version, name, address, networth, valid_from,
       lead(valid_from) over v as valid_to, seq
from c where changes window v as (partition by certno order by valid_from nulls first, seq nulls first)
"""
