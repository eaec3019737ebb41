"""Mixed sources: targets against a stepwise sharing out, and what is taken.  All
documents are made up for the tests."""

from __future__ import annotations

import collections
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reelcat.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, rate string"


def made_docs() -> list[tuple]:
    rng = random.Random(4)
    sizes = {"a": 300, "b": 40, "é": 5, "z": 200, None: 60, "empty": 3}
    rows = [(i, " \n".join(["word"] * rng.randrange(0, 90)), source, "clash", "clash")
            for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows = [(i, None if source == "empty" else text, source, *rest) for i, text, source, *rest in rows]
    return [*rows, rows[0], (None, "no id here", "a", None, None), (9999, "long " * 100_000, "z", None, None)]


def shared_out(sizes: dict, weights: dict) -> dict:
    """Targets by giving the excess to the others until no source has too much."""
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: 3 * sizes[s] if s in full else Fraction(rest * weights[s], weight) for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > 3 * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_docs(), SCHEMA).repartition(3)


def test_targets_and_what_is_taken(docs):
    sizes = collections.Counter()
    for _, text, source, *_ in made_docs():
        sizes[source] += len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    targets = shared_out(sizes, {s: 1 + i % 3 for i, s in enumerate(order)})
    found = mixing.count_copies(docs, mixing.weights_in_turn(docs)).collect()
    assert len(found) == len(made_docs())
    taken = collections.Counter()
    for row in found:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(float(targets[row.source]))
        assert row.copies <= 3
        taken[row.source] += row.size * row.copies
    for source, target in targets.items():
        longest = max(r.size for r in found if r.source == source)
        assert abs(taken[source] - target) <= max(longest, target / 50)


def test_the_mix_holds_each_document_as_often_as_counted(docs):
    weights = mixing.weights_in_turn(docs)
    counted = collections.Counter()
    for row in mixing.count_copies(docs, weights).collect():
        counted[row.doc_id] += row.copies
    mixed = mixing.mix_documents(docs, weights)
    assert mixed.schema == docs.schema
    assert collections.Counter(r.doc_id for r in mixed.select("doc_id").collect()) == +counted
    assert mixed.exceptAll(mixing.mix_documents(docs.repartition(7), weights)).isEmpty()


def test_given_weights_and_unnamed_sources(spark, docs):
    weights = spark.createDataFrame([("a", 1.0), ("unused", 5.0)], "source string, weight double")
    found = mixing.count_copies(docs, weights).groupBy("source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"))
    targets = {r.source: (r.target, r.size) for r in found.collect()}
    assert targets["a"][0] == 3 * targets["a"][1] and all(t == 0 for s, (t, _) in targets.items() if s != "a")


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    weights = mixing.weights_in_turn(nothing)
    assert mixing.count_copies(nothing, weights).count() == mixing.mix_documents(nothing, weights).count() == 0
