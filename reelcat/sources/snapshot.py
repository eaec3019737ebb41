"""Snapshots of the catalog: each table, typed as declared, written as a new
version of its folder (see ``store``), so a rerun replaces the snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.sources import schemas, store
from reelcat.sources.catalog import Catalog


def snapshot_catalog(spark: SparkSession, cat: Catalog, out_folder: str) -> DataFrame:
    """Write the five tables below ``out_folder`` and report rows written,
    counted from the files as read back with the declared schema."""
    parts = []
    for name, df in cat.tables().items():
        declared = schemas.CATALOG[name]
        written = store.replace_table(df.to(declared), f"{out_folder}/{name}", declared)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows_written"))
                     .select(F.lit(name).alias("table_name"), "rows_written"))
    return reduce(DataFrame.unionByName, parts)


def read_snapshot(spark: SparkSession, out_folder: str) -> Catalog:
    """The latest snapshot, read with the declared schemas."""
    return Catalog(**{name: store.read_latest(spark, f"{out_folder}/{name}", declared)
                      for name, declared in schemas.CATALOG.items()})
