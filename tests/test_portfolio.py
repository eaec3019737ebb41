"""The portfolio grid on a catalog built to hit every alignment case: empty
lists, one-entry lists, repeated credits, a '' studio name next to the ''
padding, and two executives sharing a name (all names are made up)."""

from __future__ import annotations

import datetime as dt

import duckdb

from reelcat.plans.portfolio import EXEC_PORTFOLIO_SQL, exec_portfolio
from tests.catalogs import catalog
from tests.compare import canon, diff, spark_rows


def test_grid_matches_sql_on_edge_cases(spark):
    cat = catalog(
        spark,
        studio=[("", "lot", 1), ("", "lot2", 3), ("A", "x", 1), ("B", "y", 2), ("없음", "z", 4),
                ("C", "w", None)],
        movieexec=[(1, "Ann", "a", 1), (2, "Bob", "b", 2), (3, "Cy", None, None), (4, "Ann", "d", 4),
                   (5, None, "e", 5), (6, "Dee", "f", 6)],
        moviestar=[("Ann", "s", "female", dt.date(1980, 1, 1))],
        movie=[("M1", 2000, 90, "t", "A", 2), ("M2", 2001, 90, "t", "A", 2), ("M3", 1999, 90, "t", "A", 2),
               ("M0", 2000, 90, "t", "A", 6)],
        starsin=[("M1", 2000, "Ann"), ("M1", 2000, "Ann"), ("M9", 1990, "Ann"), ("M1", 2000, "Dee"),
                 ("M2", 2001, "Dee"), ("M2", 2001, "Dee"), ("M2", 2001, "Dee")])
    got = spark_rows(exec_portfolio(cat))
    con = duckdb.connect()
    for name, df in cat.tables().items():
        con.register(f"{name}_frame", df.toPandas())
        con.execute(f"create view {name} as select * from {name}_frame")
    want = {}
    for row in con.execute(EXEC_PORTFOLIO_SQL).fetchall():
        key = tuple(canon(x) for x in row)
        want[key] = want.get(key, 0) + 1
    from collections import Counter
    assert got == Counter(want), diff(got, Counter(want))
