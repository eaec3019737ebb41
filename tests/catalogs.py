"""Small catalogs built by the tests.  Names, addresses and amounts are made
up for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

from reelcat.sources import schemas
from reelcat.sources.catalog import Catalog

NOW = dt.datetime(2026, 12, 31)


def money(x):
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.01"))


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.ALL_TABLES[name])


def catalog(spark, studio=(), movieexec=(), moviestar=(), movie=(), starsin=()) -> Catalog:
    return Catalog(
        studio=frame(spark, "studio", list(studio)),
        movieexec=frame(spark, "movieexec", [(c, n, a, money(w)) for c, n, a, w in movieexec]),
        moviestar=frame(spark, "moviestar", list(moviestar)),
        movie=frame(spark, "movie", list(movie)),
        starsin=frame(spark, "starsin", list(starsin)),
    )
