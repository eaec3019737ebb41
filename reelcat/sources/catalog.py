"""Reading the catalog, its change batches and the payroll.

Each table is the Parquet file or folder ``<folder>/<name>.parquet`` and is read
with its declared schema (``schemas``).  A stored column whose type differs
from the declared one fails the read instead of being cast.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelcat.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name}: missing")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name}: stored {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema, failing on a type mismatch."""
    declared = schema if schema is not None else schemas.ALL_TABLES[name]
    stored = spark.read.parquet(table_path(folder, name))
    check_schema(name, stored.schema, declared)
    return stored.select(*[f.name for f in declared.fields])


class Catalog:
    """The five catalog tables, each given as a DataFrame or as a function that
    reads it when it is first used.  A change returns a new Catalog."""

    def __init__(self, *, studio, movieexec, moviestar, movie, starsin):
        self._tables: dict[str, DataFrame | Callable[[], DataFrame]] = {
            "studio": studio, "movieexec": movieexec, "moviestar": moviestar, "movie": movie, "starsin": starsin}

    def _table(self, name: str) -> DataFrame:
        if not isinstance(self._tables[name], DataFrame):
            self._tables[name] = self._tables[name]()
        return self._tables[name]

    studio = property(lambda self: self._table("studio"))
    movieexec = property(lambda self: self._table("movieexec"))
    moviestar = property(lambda self: self._table("moviestar"))
    movie = property(lambda self: self._table("movie"))
    starsin = property(lambda self: self._table("starsin"))

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        return Catalog(**{**self._tables, **tables})

    def tables(self) -> dict[str, DataFrame]:
        return {name: self._table(name) for name in self._tables}

    def register(self) -> None:
        """Expose the tables as temporary views for SQL callers."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    return Catalog(**{name: partial(read_table, spark, folder, name) for name in schemas.CATALOG})


def read_batch(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)
