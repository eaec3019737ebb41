"""The new-star and credit feeds as streams.

A feed is a folder (or file) of Parquet batches read with ``readStream``.
Each micro-batch is applied with ``foreachBatch`` to the catalog as it stands
after the earlier micro-batches: the base tables plus the rows earlier
epochs added.  The rows an epoch adds are written to ``<sink>/<table>/e<epoch>``
through the versioned store, so a replayed epoch (after a failure between
writing and committing) finds its rows written and adds nothing twice, and
the stream's checkpoint makes a restarted query resume after the last
committed epoch.  Re-delivered copies of a credit are dropped against the
seqs already applied, also across runs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelcat.operators.changes import add_sums, sum_deltas
from reelcat.plans import movies, payroll, stars, starplays
from reelcat.plans.rules import gender_counts
from reelcat.session import materialize
from reelcat.sources import schemas, store
from reelcat.sources.catalog import Catalog

STAR_ROW = T.StructType(schemas.MOVIESTAR.fields + [T.StructField("seq", T.LongType())])
MOVIE_ROW = T.StructType(schemas.MOVIE.fields + [T.StructField("seq", T.LongType())])
CREDIT_ROW = T.StructType(schemas.STARSIN.fields + [T.StructField("seq", T.LongType())])
REPORT_ROW = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("title", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("name", T.StringType()),
])


def epoch_parts(spark: SparkSession, folder: str, schema: T.StructType,
                before: int | None = None) -> DataFrame:
    """Union of the latest complete version of every epoch under ``folder``
    (only epochs below ``before``, when given: a replayed epoch recomputes
    from exactly the state it first saw)."""
    paths = []
    if store.exists(spark, folder):
        fs, jpath = store._fs(spark, folder)
        for status in fs.listStatus(jpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("e") and \
                    (before is None or int(name[1:]) < before):
                latest = store.latest_version(spark, f"{folder}/{name}")
                if latest is not None:
                    paths.append(latest)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_epoch(spark: SparkSession, folder: str, epoch: int, df: DataFrame) -> None:
    store.write_once(spark, f"{folder}/e{epoch:012d}", lambda: df)


#: A micro-batch takes so many bytes of files, one file at least.  Every micro-batch has
#: a cost of its own, so a feed of many small files is read in few of them.
BATCH_BYTES = 1 << 30


def run_feed(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
             apply: Callable[[DataFrame, int], None], bytes_per_batch: int = BATCH_BYTES,
             name: str | None = None, totals: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Read ``source`` as a stream and apply every available micro-batch,
    then stop (a run processes what has arrived; the next run resumes).  With
    ``totals``, an aggregation of the stream, the state store keeps the groups
    over all runs, and a micro-batch has those that changed."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    if not store.is_folder(spark, source):
        # A single file is given as a one-file glob: a plain file path would
        # become the base path of partition discovery, which must be a folder.
        source = source[:-1] + "[" + source[-1] + "]"
    feed = reader.parquet(source)
    if totals is not None:
        feed = totals(feed)
    writer = feed.writeStream.outputMode("append" if totals is None else "update").foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def apply_star_feed(spark: SparkSession, moviestar: DataFrame, source: str, sink: str,
                    now: dt.datetime, seed: int) -> DataFrame:
    """Insert the stars of the feed at ``source`` with the insert rules.
    Returns the moviestar table: old rows with seq NULL plus every star the
    feed inserted, over all runs so far."""
    added = f"{sink}/moviestar"
    # The stars are counted per birthdate and gender once per run; each
    # micro-batch adds the counts of the stars earlier epochs inserted, so its
    # gender vote does not rescan the whole table.
    base_counts = materialize(gender_counts(moviestar))

    def apply(batch: DataFrame, epoch: int) -> None:
        inserted = epoch_parts(spark, added, STAR_ROW, before=epoch).select(*stars.STAR_COLUMNS)
        current = moviestar.select(*stars.STAR_COLUMNS).unionByName(inserted)
        counts = base_counts.unionByName(gender_counts(inserted))
        write_epoch(spark, added, epoch, stars.new_stars(current, batch, now, seed, counts))

    run_feed(spark, source, schemas.STAR_BATCH, f"{sink}/_checkpoint", apply)
    old = moviestar.select(*stars.STAR_COLUMNS, F.lit(None).cast("bigint").alias("seq"))
    return old.unionByName(epoch_parts(spark, added, STAR_ROW))


def apply_star_feed_by_submission(spark: SparkSession, moviestar: DataFrame, source: str, sink: str,
                                  now: dt.datetime, seed: int) -> DataFrame:
    """Receive the feed at ``source`` and return the moviestar table with its
    stars in the order of their submission.

    A row may arrive long after rows submitted later, and then moves them all
    one place on.  So the stream only keeps what arrives, once per epoch, and
    the order is made from all rows received over all runs."""
    received = f"{sink}/received"
    run_feed(spark, source, schemas.STAR_BATCH, f"{sink}/_checkpoint",
             lambda batch, epoch: write_epoch(spark, received, epoch, batch))
    return stars.stars_by_submission(moviestar, epoch_parts(spark, received, schemas.STAR_BATCH), now, seed)


def apply_credit_feed(spark: SparkSession, cat: Catalog, source: str, sink: str,
                      now: dt.datetime, seed: int) -> DataFrame:
    """Insert the credits of the feed at ``source`` through the star-plays
    rules.  Returns one row per row added, over all runs so far."""
    folders = {t: f"{sink}/{t}" for t in ("movie", "moviestar", "starsin", "report")}
    shapes = {"movie": MOVIE_ROW, "moviestar": STAR_ROW, "starsin": CREDIT_ROW,
              "report": REPORT_ROW}

    # What the fill rules need to know of the catalog is counted once per run;
    # each micro-batch adds the movies and stars of earlier epochs.
    base = starplays.CreditFacts.of(cat.movie, cat.moviestar, seed).saved(materialize)

    def apply(batch: DataFrame, epoch: int) -> None:
        seen = epoch_parts(spark, folders["report"], REPORT_ROW, before=epoch) \
            .filter(F.col("target") == "starsin").select("seq")
        fresh = batch.dropDuplicates(["seq"]).join(seen, "seq", "left_anti")
        new_movies, new_stars = (
            epoch_parts(spark, folders[t], shapes[t], before=epoch).select(*columns)
            for t, columns in (("movie", movies.MOVIE_COLUMNS), ("moviestar", stars.STAR_COLUMNS)))
        current = cat.with_tables(movie=cat.movie.unionByName(new_movies), moviestar=cat.moviestar.unionByName(new_stars))
        facts = base.plus(starplays.CreditFacts.of(new_movies, new_stars, seed), seed)
        added_movies, added_stars, added_credits, report = starplays.insert_starplays(current, fresh, now, seed, facts)
        # the report is written last: its starsin rows mark the seqs as applied
        write_epoch(spark, folders["movie"], epoch, added_movies)
        write_epoch(spark, folders["moviestar"], epoch, added_stars)
        write_epoch(spark, folders["starsin"], epoch, added_credits)
        write_epoch(spark, folders["report"], epoch, report)

    run_feed(spark, source, schemas.CREDIT_BATCH, f"{sink}/_checkpoint", apply)
    return epoch_parts(spark, folders["report"], REPORT_ROW)


RAISE_TOTALS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("total", T.DecimalType(28, 2)), T.StructField("unknown", T.BooleanType()),
    T.StructField("deltas", T.LongType()), T.StructField("epoch", T.LongType())])


def apply_payroll_feed(spark: SparkSession, employees: DataFrame, source: str, sink: str, now: dt.datetime) -> DataFrame:
    """Apply hires and raises of the feed at ``source``.  Returns the new
    employees table with the number of ``raises`` applied, over all runs so far.

    Raises are summed up per id in the stream's state, whether or not the id
    belongs to an employee yet, so a raise may come before its hire.  Hires are kept
    as they come; their ids follow from all of them in order of seq."""
    totals, hired = f"{sink}/raises", f"{sink}/hires"
    run_feed(spark, source, schemas.PAYROLL_CHANGES, f"{sink}/_checkpoint_raises",
             lambda batch, epoch: write_epoch(spark, totals, epoch, batch.withColumn("epoch", F.lit(epoch).cast("bigint"))),
             totals=lambda feed: sum_deltas(payroll.raises(feed), "id", "amount"))
    run_feed(spark, source, schemas.PAYROLL_CHANGES, f"{sink}/_checkpoint_hires",
             lambda batch, epoch: write_epoch(spark, hired, epoch, batch.filter("kind = 'hire'")))
    latest = epoch_parts(spark, totals, RAISE_TOTALS).groupBy("id").agg(
        F.max_by(F.struct("total", "unknown", "deltas"), "epoch").alias("_t")).select("id", "_t.*")
    new = payroll.hire_employees(employees, epoch_parts(spark, hired, schemas.PAYROLL_CHANGES), now)
    table = employees.select(*payroll.EMPLOYEE_COLUMNS).unionByName(new.select(*payroll.EMPLOYEE_COLUMNS))
    return add_sums(table, latest, "id", "salary", "raises")
