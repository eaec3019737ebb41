"""Reading the corpus tables and working on them in blocks of rows."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_key(text: str = "text") -> Column:
    """With ``doc_id``, what tells documents apart when ids repeat."""
    return F.xxhash64(text)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, so that a task holds Python objects for few texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def forget_oldest(cache: dict) -> None:
    """Remove the older half of a cache's entries."""
    for key in list(itertools.islice(cache, len(cache) // 2)):
        del cache[key]


def gathered(items: Iterator, size: int = 10_000) -> Iterator[list]:
    """Lists of up to ``size`` consecutive items."""
    while some := list(itertools.islice(items, size)):
        yield some


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """A text column as strings, NULL as the empty string."""
    return [x or "" for x in batch.column(name).to_pylist()]


def with_columns(batch: pa.RecordBatch, keep: list[str], schema: pa.Schema, **new) -> pa.RecordBatch:
    """Some columns of a batch and new ones, as the rows of ``schema``."""
    arrays = [batch.column(n) for n in keep] + [pa.array(v, schema.field(n).type) for n, v in new.items()]
    return pa.RecordBatch.from_arrays(arrays, names=[*keep, *new]).select(schema.names)


def small_enough(df: DataFrame, rows: int, size: int) -> bool:
    """Whether a table has at most so many rows and bytes; a row is measured as
    JSON.  Reads no more rows than needed."""
    row = F.octet_length(F.to_json(F.struct("*"))).cast("long").alias("size")
    found = df.select(row).limit(rows + 1).agg(F.count("*").alias("rows"), F.coalesce(F.sum("size"), F.lit(0)).alias("size")).first()
    return found["rows"] <= rows and found["size"] <= size


def sized_broadcast(df: DataFrame, rows: int = 500_000, size: int = 32 << 20) -> DataFrame:
    """Mark a table for broadcast if it is measured to be small; a larger one is
    left to a shuffled join."""
    return F.broadcast(df) if small_enough(df, rows, size) else df
