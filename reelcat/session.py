"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "reelcat", extra: dict | None = None) -> SparkSession:
    """A session tuned for the catalog jobs: AQE on (coalescing and skew-join
    splitting for the hot studio, executive and star), UTC, no web UI.  The
    number of shuffle partitions is the cluster's own unless it is given."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Session setting naming the folder below which jobs write their tables;
#: by default ``<spark.checkpoint.dir>/reelcat``.
OUTPUT_DIR = "spark.reelcat.outputDir"

#: Session setting remembering the folder a local session without
#: ``spark.checkpoint.dir`` was given.
LOCAL_ROOT = "spark.reelcat.localCheckpointRoot"


def runs_in_one_process(spark: SparkSession) -> bool:
    """Whether driver and executors are one process (``local[...]``)."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints and the jobs' written tables go below it, so that every
    executor (and a restarted application) sees them.  Only a local-mode
    session without the setting gets a folder of its own; a cluster session
    without it is an error, because a machine-local folder would not be seen
    by the other executors.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT, None)
            or sc.getCheckpointDir())
    if not root:
        if not runs_in_one_process(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reelcat-checkpoints-")
        # remembered, so every later call in this session uses the same folder
        spark.conf.set(LOCAL_ROOT, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    return (spark.conf.get(OUTPUT_DIR, None) or checkpoint_root(spark) + "/reelcat").rstrip("/")


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's written tables, below the output root."""
    return "/".join([output_root(spark), *parts])


#: Folders that ``materialize`` made since the innermost ``temporary_results`` began.
_temporary: ContextVar[list[str] | None] = ContextVar("temporary_results", default=None)


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Remove the results materialized inside this block when it ends.  What is
    read later must have been written elsewhere by then."""
    made: list[str] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for path in made:
            _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _save(df: DataFrame) -> str:
    path = work_folder(df.sparkSession, "_intermediate", uuid.uuid4().hex)
    if (made := _temporary.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate result that later steps read
    several times: it is written as a Parquet table in a new folder below
    the shared output root and read back, so each reuse reads the saved rows
    instead of recomputing (and re-planning) the whole chain, and a lost
    executor's share is re-read rather than recomputed."""
    return df.sparkSession.read.parquet(_save(df))


class SavedSteps:
    """For an iteration whose every step is made from the one before: ``save``
    writes a step as ``materialize`` does and then removes the step before it,
    which nothing may read any more."""

    def __init__(self) -> None:
        self._last: str | None = None

    def save(self, df: DataFrame) -> DataFrame:
        before, self._last = self._last, _save(df)
        if before is not None:
            _remove(df.sparkSession, before)
        return df.sparkSession.read.parquet(self._last)
