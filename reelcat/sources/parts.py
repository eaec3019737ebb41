"""Tables stored in parts, one for each value of a column, and changed part by part.

Each step writes the parts that it changes to a folder of its own::

    <folder>/00000001/rows/<version>/year=1999/...
    <folder>/00000001/parts/<version>/...    which parts these are, also those left empty

A part is what the last step that lists it wrote.  Files of earlier steps are never
touched, so the parts that a step leaves alone stay as they were, and readers of an
earlier step are not disturbed.  The list of parts is written last: without it a step
never happened, and a rerun does it again from the same state.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.sources import store


def step_folder(folder: str, step: int) -> str:
    return f"{folder}/{step:08d}"


def has_step(spark: SparkSession, folder: str, step: int) -> bool:
    return store.latest_version(spark, f"{step_folder(folder, step)}/parts") is not None


def write_parts(rows: DataFrame, parts: DataFrame, folder: str, step: int, by: str, order: list[str]) -> None:
    """Write ``rows`` as the new content of ``parts`` (the values of ``by``, which
    is never NULL).  Rows are put into ranges of ``by`` and ``order``: a task writes
    few parts, and a large part gets several files."""
    root = step_folder(folder, step)
    rows.repartitionByRange(by, *order).write.partitionBy(by).parquet(store.new_version_path(f"{root}/rows"))
    store.write_version(parts.select(by).distinct(), f"{root}/parts")


def read_parts(spark: SparkSession, folder: str, schema: T.StructType, by: str, last_step: int) -> DataFrame:
    """The table after ``last_step``.  Filters on ``by`` reach the folders."""
    tables, known = [], set()
    for step in range(last_step, -1, -1):
        root = step_folder(folder, step)
        if not has_step(spark, folder, step):
            continue
        listed = {r[0] for r in store.read_latest(spark, f"{root}/parts").collect()}  # one row a part
        rows = store.read_latest(spark, f"{root}/rows", schema).select(*schema.names)
        tables.append(rows.filter(F.col(by).isin(sorted(listed - known))))
        known |= listed
    return reduce(DataFrame.unionByName, tables)
