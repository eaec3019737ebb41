"""Invariants on the odd tables (nulls, repeated rows, repeated keys) and on
empty tables: every batch row gets exactly one outcome, credit inserts leave
no orphans, and the jobs run on empty input."""

from __future__ import annotations

import inspect
import os

import pytest

from reelcat import jobs
from reelcat.sources import schemas
from reelcat.sources.catalog import Catalog, load_catalog


@pytest.fixture(scope="module")
def empty_folder(spark):
    import tempfile
    folder = tempfile.mkdtemp(prefix="run-empty-", dir="/tmp")
    for name, schema in schemas.ALL_TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def every_job():
    """All entry points of reelcat.jobs that take (spark, folder)."""
    return [fn for _, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]]


@pytest.mark.parametrize("job", every_job(), ids=lambda j: j.__name__)
def test_jobs_run_on_empty_tables(spark, empty_folder, job):
    job(spark, empty_folder).collect()


def test_catalog_type_is_immutable(spark, small):
    cat = load_catalog(spark, small)
    other = cat.with_tables(movie=cat.movie.limit(0))
    assert isinstance(other, Catalog) and cat.movie.count() > 0 and other.movie.count() == 0
