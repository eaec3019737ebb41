"""Exact means, row order, linear run lengths, and days named by their data.
The figures are made up so that a mean lies just below a rounding boundary."""

from __future__ import annotations

import os
import shutil
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.operators.aggregates import exact_mean
from reelcat.operators.windows import run_spans


def test_means_round_half_away_from_zero(spark):
    rows = [(Decimal("-0.01"), 2), (Decimal("0.01"), 2), (Decimal("0.02"), 3), (None, 0)]
    found = spark.createDataFrame(rows, "s decimal(18,2), n long").select(exact_mean(F.col("s"), F.col("n"), 2).alias("m")).collect()
    assert [r.m for r in found] == [Decimal("-0.01"), Decimal("0.01"), Decimal("0.01"), None]


@pytest.mark.parametrize("job", ["movie_cast_report", "studio_movie_counts", "studio_movies", "search_movies",
                                 "search_length_range", "search_star_born_after", "browse_movies"])
def test_reports_come_in_order(spark, medium, job):
    positions = [r.position for r in getattr(jobs, job)(spark, medium).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_a_long_run_takes_linear_time(spark):
    rows = spark.range(120_000).select(F.lit(1).alias("g"), F.col("id").alias("i"), F.floor(F.col("id") / 3).alias("v"))
    start = time.monotonic()
    assert run_spans(rows, ["g"], "i", "v", "n").where("n = 3").count() == 40_000
    assert time.monotonic() - start < 60


def test_a_changed_batch_is_a_new_day(spark, small, scratch):
    folder = f"{scratch}/tables"
    shutil.copytree(small, folder)
    first = {r.table_name: r.rows for r in jobs.catalog_change_day(spark, folder).collect()}
    assert {r.table_name: r.rows for r in jobs.catalog_change_day(spark, folder).collect()} == first
    few = spark.read.parquet(f"{small}/star_batch.parquet").limit(2).toPandas()
    os.chmod(f"{folder}/star_batch.parquet", 0o644)
    spark.createDataFrame(few, spark.read.parquet(f"{small}/star_batch.parquet").schema).coalesce(1).write.parquet(f"{scratch}/new")
    part = next(n for n in os.listdir(f"{scratch}/new") if n.endswith(".parquet"))
    shutil.copyfile(f"{scratch}/new/{part}", f"{folder}/star_batch.parquet")
    spark.catalog.clearCache()
    again = {r.table_name: r.rows for r in jobs.catalog_change_day(spark, folder).collect()}
    assert again["moviestar"] < first["moviestar"]
