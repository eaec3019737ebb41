"""Versioned Parquet tables.

Every write goes to a new version folder ``<table>/v<time>-<id>`` and Spark's
``_SUCCESS`` marker makes it complete; readers take the newest complete
version.  A rerun therefore *replaces* a table (readers move to the new
version) without appending and without deleting anything, and a job stopped
mid-write leaves only an incomplete version that readers ignore.

Listing goes through the Hadoop FileSystem of the session, so the store works
on whatever shared file system Spark itself writes to (HDFS, S3, local).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))



def files_state(df: DataFrame) -> list[str]:
    """Name, length and modification time of the files behind a table, in
    order: what tells a table's data from earlier data at the same path."""
    spark, state = df.sparkSession, []
    for path in sorted(df.inputFiles()):
        fs, jpath = _fs(spark, path)
        status = fs.getFileStatus(jpath)
        state.append(f"{path}:{status.getLen()}:{status.getModificationTime()}")
    return state


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version of a table, or None."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return None
    names = sorted(
        (status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()),
        reverse=True,
    )
    for name in names:
        if name.startswith("v") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/_SUCCESS")):
            return f"{folder}/{name}"
    return None


def new_version_path(folder: str) -> str:
    return f"{folder}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, folder: str, partitions: int | None = None) -> str:
    """Write ``df`` as a new version of the table at ``folder``; return its path."""
    path = new_version_path(folder)
    out = df.repartition(partitions) if partitions else df
    out.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, folder: str, schema: T.StructType | None = None) -> DataFrame:
    path = latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no complete version of the table at {folder}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def replace_table(df: DataFrame, folder: str, schema: T.StructType | None = None) -> DataFrame:
    """Write a new version and return the table as read back from it.

    Reading back cuts the lineage: later steps start from the written files,
    and a lost executor is recovered from them instead of from the whole chain.
    """
    spark = df.sparkSession
    path = write_version(df, folder)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def write_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame],
               schema: T.StructType | None = None) -> DataFrame:
    """The table at ``folder``, written by ``build()`` only if no complete
    version exists yet.  Re-running a stopped multi-step job therefore redoes
    no finished step."""
    if latest_version(spark, folder) is None:
        write_version(build(), folder)
    return read_latest(spark, folder, schema)
