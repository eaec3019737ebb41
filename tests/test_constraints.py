"""Constraint checks on batches, with made-up bins and boxes of a warehouse: a
bin has a code and holds up to 500 kg, a box lies in a bin."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelcat.operators.constraints import check_deletes, check_inserts, check_updates


def outcomes(df, key: str) -> dict:
    return {r[key]: r.outcome for r in df.collect()}


def test_inserts_get_the_first_failing_code(spark):
    bins = spark.createDataFrame([("north", 80)], "code string, load int")
    batch = spark.createDataFrame([(1, "east", 501), (2, "east", 500), (3, None, 1), (4, "west", None), (5, "north", 7)],
                                  "seq int, code string, load int")
    checked = check_inserts(bins, batch, ["code"], not_null=["load"], predicates=[F.col("load") <= 500])
    assert outcomes(checked, "seq") == {1: "CHECK", 2: "accepted", 3: "NOT_NULL", 4: "NOT_NULL", 5: "UNIQUE"}


def test_children_need_their_parent_and_parents_keep_their_children(spark):
    bins = spark.createDataFrame([("north",), ("east",)], "code string")
    boxes = spark.createDataFrame([(10, "north")], "label int, bin string")
    new = spark.createDataFrame([(1, 11, "south"), (2, 12, "east"), (3, 10, "east")], "seq int, label int, bin string")
    parent = [(bins, [("bin", "code")])]
    assert outcomes(check_inserts(boxes, new, ["label"], parents=parent), "label") == {
        11: "FK_PARENT_MISSING", 12: "accepted", 10: "UNIQUE"}
    gone = spark.createDataFrame([("north",), ("east",)], "code string")
    assert outcomes(check_deletes(bins, gone, ["code"], children=[(boxes, [("code", "bin")])]), "code") == {
        "north": "FK_CHILD_EXISTS", "east": "accepted"}
    moved = spark.createDataFrame([(10, "attic")], "label int, bin string")
    assert outcomes(check_updates(boxes, moved, ["label"], parents=parent), "label") == {10: "FK_PARENT_MISSING"}


def test_only_accepted_rows_claim_a_key(spark):
    table = spark.createDataFrame([], "name string, age int")
    batch = spark.createDataFrame([(1, "K", 500), (2, "K", 20), (3, "K", 30), (4, None, 30)],
                                  "seq int, name string, age int")
    checked = check_inserts(table, batch, ["name"], not_null=["age"],
                            predicates=[F.col("age") < 110])
    assert {r.seq: r.outcome for r in checked.collect()} == {
        1: "CHECK", 2: "accepted", 3: "UNIQUE", 4: "NOT_NULL"}
