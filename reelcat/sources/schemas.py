"""Declared schemas of the catalog, its change batches, the payroll and the
nested outputs.  Tables are read with these schemas; a stored column of
another type is an error, never a silent cast."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DateType()
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STUDIO = _schema(("name", S), ("address", S), ("presno", L))
MOVIEEXEC = _schema(("certno", L), ("name", S), ("address", S), ("networth", MONEY))
MOVIESTAR = _schema(("name", S), ("address", S), ("gender", S), ("birthdate", D))
MOVIE = _schema(("title", S), ("year", I), ("length", I), ("incolor", S),
                ("studioname", S), ("producerno", L))
STARSIN = _schema(("movietitle", S), ("movieyear", I), ("starname", S))

STAR_BATCH = _schema(("seq", L), ("name", S), ("address", S), ("gender", S),
                     ("birthdate", D), ("submitted_at", TS))
MOVIE_CHANGES = _schema(("seq", L), ("action", S), ("title", S), ("year", I), ("length", I),
                        ("incolor", S), ("studioname", S), ("producerno", L),
                        ("submitted_at", TS))
EXEC_CHANGES = _schema(("seq", L), ("certno", L), ("name", S), ("address", S),
                       ("networth", MONEY), ("submitted_at", TS))
CREDIT_BATCH = _schema(("seq", L), ("title", S), ("year", I), ("name", S), ("submitted_at", TS))

EMPLOYEES = _schema(("id", L), ("name", S), ("salary", MONEY), ("created_date", TS))
PAYROLL_CHANGES = _schema(("seq", L), ("kind", S), ("id", L), ("name", S), ("amount", MONEY),
                          ("changed_at", TS))

#: The five catalog tables, in the order reports list them.
CATALOG = {
    "studio": STUDIO,
    "movieexec": MOVIEEXEC,
    "moviestar": MOVIESTAR,
    "movie": MOVIE,
    "starsin": STARSIN,
}

#: Logical keys of the catalog tables (Spark does not enforce them).
KEYS = {
    "studio": ["name"],
    "movieexec": ["certno"],
    "moviestar": ["name"],
    "movie": ["title", "year"],
    "starsin": ["movietitle", "movieyear", "starname"],
}

BATCHES = {
    "star_batch": STAR_BATCH,
    "movie_changes": MOVIE_CHANGES,
    "exec_changes": EXEC_CHANGES,
    "credit_batch": CREDIT_BATCH,
    "employees": EMPLOYEES,
    "payroll_changes": PAYROLL_CHANGES,
}

ALL_TABLES = {**CATALOG, **BATCHES}

#: Nested studio table: each studio with its movies and a sampled star roster.
STUDIOINFO = T.StructType([
    T.StructField("name", S), T.StructField("address", S), T.StructField("president", S),
    T.StructField("movies", T.ArrayType(_schema(("title", S), ("year", I), ("budget", L),
                                                 ("producer", S)))),
    T.StructField("stars", T.ArrayType(_schema(("name", S), ("fee", L), ("grade", I)))),
])

#: Nested executive table: each executive with produced movies and led studios.
MOVIEEXECINFO = T.StructType([
    T.StructField("certno", L), T.StructField("name", S), T.StructField("address", S),
    T.StructField("networth", MONEY),
    T.StructField("movies", T.ArrayType(_schema(("title", S), ("year", I),
                                                 ("contract_date", D), ("salary", L)))),
    T.StructField("studios", T.ArrayType(_schema(("name", S), ("emp_count", I)))),
])
