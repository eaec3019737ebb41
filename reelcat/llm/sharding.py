"""Shards of equal size by sampled splitters.

Documents are put in order of a hash of their text, so that equal texts lie
together.  A sample of the keys, weighted by size, gives quantile boundaries
that cut this order into ranges; a text that fills several ranges by itself is
cut by ``doc_id`` there.  Each range's true size is then summed up, overfull
ranges are divided further, and running sums give every document its place in
the whole order, which is cut into shards of equal bytes.  A text with more rows
than a task sorts, such as an empty one, has parts of its own, divided by ``doc_id``.

Equal texts stay in one shard unless together they exceed a hundredth of it.
A NULL text has no bytes.  Rows may repeat; each gets a slot of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.llm import expressions, tables
from reelcat.session import materialize

#: Bytes that a record takes besides its text.
RECORD_BYTES = 8
#: Ranges per shard, sampled keys per range, and most rows that one task sorts.
RANGES, SAMPLES, TASK_ROWS = 4, 200, 1_000_000

RESULT = "doc_id long, size long, text_crc32 long, shard int, slot long"


def splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int | None]]:
    """Boundaries (key, doc_id) of ``ranges`` ranges of about equal bytes, from a
    sample of about SAMPLES keys per range drawn in proportion to size.  The
    boundary has a ``doc_id`` only if its key fills a range by itself."""
    wanted = ranges * SAMPLES
    share = F.col("size") * wanted / F.lit(total)  # a row's expected number of draws
    draw = F.pmod(F.xxhash64("doc_id", "key", F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    drawn = (rows.where("doc_id is not null").where(draw < share)
             .select("key", "doc_id", F.greatest(share, F.lit(1.0)).alias("weight")).orderBy("key", "doc_id").collect())
    whole, run, bounds = sum(r.weight for r in drawn), 0.0, []
    for row in drawn:
        if run >= whole * (len(bounds) + 1) / ranges:
            bounds.append((row.key, row.doc_id))
        run += row.weight
    full = {a[0] for a, b in zip(bounds, bounds[1:]) if a[0] == b[0]}
    return sorted({(key, doc_id if key in full else None) for key, doc_id in bounds}, key=lambda b: (b[0], b[1] or 0))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (the
    place within the shard, from 0 without gaps)."""
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")))
    total = rows.agg(F.sum("size")).first()[0]
    if not total:
        return docs.sparkSession.createDataFrame([], RESULT)
    bounds = splitters(rows, total, shards * RANGES)

    def is_below(i: int):
        key, doc_id = bounds[i]
        below = F.col("key") < key
        return below if doc_id is None else below | ((F.col("key") == key) & (
            F.col("doc_id").isNull() | (F.col("doc_id") < doc_id)))

    rows = rows.withColumn("range", expressions.range_of(is_below, len(bounds)))
    counts = {r["range"]: r["count"] for r in rows.groupBy("range").count().collect()}
    cut_by_id = {i + 1 for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a[0] == b[0]}
    parts = [math.ceil(counts.get(i, 0) / TASK_ROWS) or 1 for i in range(len(bounds) + 1)]
    spread = F.when(F.col("range").isin(*cut_by_id), F.col("doc_id")) if cut_by_id else F.lit(None)
    divided = F.array(*map(F.lit, parts))[F.col("range")]
    crowded = [i for i, n in enumerate(parts) if n > 1]
    frequent = materialize(rows.where(F.col("range").isin(crowded)).groupBy("range", "key").count().where(F.col("count") > TASK_ROWS)
                           .select("range", "key", F.ceil(F.col("count") / TASK_ROWS).cast("int").alias("pieces"))) if crowded else None
    rows = (rows.withColumn("pieces", F.lit(None).cast("int")) if frequent is None
            else rows.join(tables.sized_broadcast(frequent), ["range", "key"], "left"))
    alone = F.col("pieces").isNotNull()
    rows = rows.withColumns({"own": F.when(alone, F.col("key")).otherwise(0),  # the text that has this part to itself
                             "part": F.when(alone, F.pmod(F.xxhash64("doc_id"), F.col("pieces")))
                             .otherwise(F.pmod(F.xxhash64("key", spread), divided)).cast("int")})

    before = Window.orderBy("range", "own", "part").rowsBetween(Window.unboundedPreceding, -1)
    text_parts = Window.partitionBy("range", "own")
    offsets = rows.groupBy("range", "own", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    offsets = offsets.select("range", "own", "part", "bytes", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                             F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"))
    offsets = offsets.withColumns({"own_start": F.min("bytes_before").over(text_parts), "own_size": F.sum("bytes").over(text_parts)})
    ordered = Window.partitionBy("range", "own", "part").orderBy("key", "doc_id")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy("range", "own", "part", "key")
    placed = (rows.withColumns({"end": F.sum("size").over(running), "number": F.row_number().over(ordered)})
              .withColumns({"group_start": F.min(F.col("end") - F.col("size")).over(group),
                            "group_size": F.sum("size").over(group)})
              .join(tables.sized_broadcast(offsets.drop("bytes")), ["range", "own", "part"])
              .withColumns({"group_start": F.when(alone, F.col("own_start")).otherwise(F.col("bytes_before") + F.col("group_start")),
                            "group_size": F.when(alone, F.col("own_size")).otherwise(F.col("group_size"))}))
    # what is kept together goes where its middle lies
    middle = F.when(F.col("group_size") * 100 * shards <= total, F.col("group_start") + F.col("group_size") / 2).otherwise(
        F.col("bytes_before") + F.col("end") - F.col("size") / 2)
    placed = materialize(placed.select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.col("number")).alias("number"),
        F.floor(middle * shards / F.lit(total)).cast("int").alias("shard")))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))  # one row a shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot"))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document in ``documents``, under the law ``bytes``:
    shards have nearly equal sizes, and none is planned for growth."""
    return shard_documents(tables.read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
