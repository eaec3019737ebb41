"""Jobs that write tables, read databases or consume streams: replacement on
rerun, round trips, restarts without loss or repeats.  Any rows the tests write themselves are
made up."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelcat import jobs
from reelcat.sources import schemas, store
from reelcat.sources.catalog import SchemaMismatch, read_table
from reelcat.sources.snapshot import read_snapshot
from reelcat.streaming import feeds
from tests.compare import spark_rows


def test_store_rerun_replaces_without_appending(spark, scratch):
    folder = f"{scratch}/t"
    store.write_version(spark.range(5), folder)
    store.write_version(spark.range(3), folder)
    assert store.read_latest(spark, folder).count() == 3


def test_write_once_skips_a_finished_step(spark, scratch):
    folder = f"{scratch}/step"
    calls = []

    def build():
        calls.append(1)
        return spark.range(4)

    assert store.write_once(spark, folder, build).count() == 4
    assert store.write_once(spark, folder, build).count() == 4
    assert calls == [1]


def test_snapshot_twice_keeps_one_copy(spark, small, scratch):
    out = f"{scratch}/snap"
    first = dict(jobs.snapshot_catalog(spark, small, out).collect())
    second = dict(jobs.snapshot_catalog(spark, small, out).collect())
    assert first == second
    snap = read_snapshot(spark, out)
    for name, df in snap.tables().items():
        assert df.count() == first[name]
        assert df.schema == schemas.CATALOG[name]


def test_schema_mismatch_fails_the_read(spark, scratch):
    bad = f"{scratch}/studio.parquet"
    spark.createDataFrame([("x", "y", 1)], "name string, address string, presno int") \
        .write.parquet(bad)
    try:
        read_table(spark, scratch, "studio")
    except SchemaMismatch as err:
        assert "presno" in str(err)
    else:
        raise AssertionError("a presno stored as int must fail the read")


def test_jdbc_round_trip_keeps_rows_and_types(spark, small):
    back = jobs.jdbc_copy_catalog(spark, small)
    movie = spark.read.schema(schemas.MOVIE).parquet(f"{small}/movie.parquet")
    assert back.schema == movie.schema
    assert back.rdd.getNumPartitions() == 4
    assert spark_rows(back) == spark_rows(movie)


def _split_feed(spark, source_file, folder, parts):
    """Copy a batch table into ``parts`` files by seq range, as a feed."""
    table = pq.read_table(source_file).to_pandas().sort_values("seq")
    os.makedirs(folder, exist_ok=True)
    chunk = (len(table) + parts - 1) // parts
    paths = []
    for i in range(parts):
        part = table.iloc[i * chunk:(i + 1) * chunk]
        path = f"{folder}/part-{i:03d}.parquet"
        part.to_parquet(path, index=False)
        paths.append(path)
    return paths


def test_star_stream_over_runs_equals_batch_insert(spark, small, scratch):
    feed = f"{scratch}/stars_feed"
    staged = f"{scratch}/stars_staged"
    paths = _split_feed(spark, f"{small}/star_batch.parquet", staged, 3)
    os.makedirs(feed)
    sink = f"{scratch}/stars_sink"
    for path in paths:  # one file arrives per run, with a stop in between
        os.link(path, f"{feed}/{os.path.basename(path)}")
        streamed = jobs.stream_insert_stars(spark, small, source=feed, sink=sink)
    batch = jobs.insert_stars(spark, small)
    cols = ["name", "address", "seq"]
    assert spark_rows(streamed.select(*cols)) == spark_rows(batch.select(*cols))
    again = jobs.stream_insert_stars(spark, small, source=feed, sink=sink)
    assert again.count() == streamed.count()


def test_credit_stream_drops_redelivered_rows_across_runs(spark, small, scratch):
    feed = f"{scratch}/credit_feed"
    staged = f"{scratch}/credit_staged"
    paths = _split_feed(spark, f"{small}/credit_batch.parquet", staged, 2)
    os.makedirs(feed)
    sink = f"{scratch}/credit_sink"
    os.link(paths[0], f"{feed}/a.parquet")
    jobs.stream_insert_starplays(spark, small, source=feed, sink=sink)
    # the second run re-delivers the whole first file alongside the second
    os.link(paths[0], f"{feed}/b.parquet")
    os.link(paths[1], f"{feed}/c.parquet")
    streamed = jobs.stream_insert_starplays(spark, small, source=feed, sink=sink)
    batch = jobs.insert_starplays(spark, small)
    assert spark_rows(streamed) == spark_rows(batch)


def test_small_credit_files_are_read_together(spark, small, scratch):
    paths = _split_feed(spark, f"{small}/credit_batch.parquet", f"{scratch}/feed", 4)
    for age, path in enumerate(paths):  # the highest seqs arrived first
        os.utime(path, (1_700_000_000 - age, 1_700_000_000 - age))
    streamed = jobs.stream_insert_starplays(spark, small, source=f"{scratch}/feed", sink=f"{scratch}/sink")
    assert spark_rows(streamed) == spark_rows(jobs.insert_starplays(spark, small))
    assert os.listdir(f"{scratch}/sink/report") == [f"e{0:012d}"]


def test_small_star_files_are_read_together(spark, small, scratch):
    _split_feed(spark, f"{small}/star_batch.parquet", f"{scratch}/feed", 4)
    streamed = jobs.stream_insert_stars(spark, small, source=f"{scratch}/feed", sink=f"{scratch}/sink")
    assert spark_rows(streamed) == spark_rows(jobs.insert_stars(spark, small))
    assert os.listdir(f"{scratch}/sink/moviestar") == [f"e{0:012d}"]


def test_credit_stream_stopped_within_an_epoch_loses_and_repeats_nothing(spark, small, scratch, monkeypatch):
    sink = f"{scratch}/stopped_sink"
    write = feeds.write_epoch

    def stop_before_credits(spark, folder, epoch, df):
        if folder.endswith("/starsin"):
            raise RuntimeError("stopped")
        write(spark, folder, epoch, df)

    with monkeypatch.context() as patch:
        patch.setattr(feeds, "write_epoch", stop_before_credits)
        with pytest.raises(Exception, match="stopped"):
            jobs.stream_insert_starplays(spark, small, sink=sink)
    assert store.latest_version(spark, f"{sink}/movie/e{0:012d}") and not store.exists(spark, f"{sink}/report")
    streamed = jobs.stream_insert_starplays(spark, small, sink=sink)
    assert spark_rows(streamed) == spark_rows(jobs.insert_starplays(spark, small))


def test_catalog_change_day_counts_and_restart(spark, small):
    first = dict(jobs.catalog_change_day(spark, small).collect())
    again = dict(jobs.catalog_change_day(spark, small).collect())
    other_seed = dict(jobs.catalog_change_day(spark, small, seed=99).collect())
    assert first == again == other_seed
    assert set(first) == set(schemas.CATALOG)
    starsin = spark.read.parquet(f"{small}/starsin.parquet").count()
    credits = spark.read.parquet(f"{small}/credit_batch.parquet").select("seq").distinct().count()
    assert first["starsin"] == starsin + credits


def test_nested_tables_same_seed_same_rows(spark, small):
    a = jobs.build_studio_info(spark, small, seed=3)
    b = jobs.build_studio_info(spark, small, seed=3)
    assert spark_rows(a) == spark_rows(b)
    assert a.count() == spark.read.parquet(f"{small}/studio.parquet").count()
    sizes = a.select(F.size("stars").alias("n")).collect()
    assert all(5 <= r.n <= 15 for r in sizes)
    flat = a.select(F.explode("stars").alias("s")).select("s.*")
    lo = flat.agg(F.min("fee"), F.max("fee"), F.min("grade"), F.max("grade")).first()
    assert 10_000 <= lo[0] and lo[1] <= 99_999_999 and 1 <= lo[2] and lo[3] <= 10
    e = jobs.build_exec_info(spark, small, seed=3)
    assert e.filter(F.col("movies").isNull() | F.col("studios").isNull()).count() == 0
    dates = e.select(F.explode("movies").alias("m")).select(
        F.months_between(F.make_date("m.year", F.lit(1), F.lit(1)), "m.contract_date").alias("k"))
    k = dates.agg(F.min("k"), F.max("k")).first()
    assert 1 <= k[0] and k[1] <= 23


def test_change_diff_balances_with_the_sizes(spark, small):
    diff = {r.table_name: r for r in jobs.catalog_change_diff(spark, small).collect()}
    sizes = dict(jobs.catalog_change_day(spark, small).collect())
    for name, r in diff.items():
        assert r.rows_after == sizes[name]
        assert r.rows_after - r.rows_before == r.added - r.removed
    assert diff["starsin"].changed == 0 and diff["starsin"].removed == 0
    assert diff["movieexec"].changed > 0 and diff["movieexec"].added == 0


def test_table_diff_counts_by_key_with_copies(spark):
    from reelcat.plans.day import table_diff
    before = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "c")], "k int, v string")
    after = spark.createDataFrame([(1, "a"), (2, "B"), (3, "c"), (4, "d")], "k int, v string")
    r = table_diff("t", before, after, ["k"]).first()
    assert (r.rows_before, r.rows_after, r.added, r.removed, r.changed) == (4, 4, 1, 1, 1)
