"""Repaired conversations against trying out every edit.  All turns are made up
for the tests, damaged ones on purpose."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from reelcat.llm import turn_repair

LEGAL = re.compile(r"(s?(ua)+)?")
INSERTS = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn."""
    found = []
    for i, (role, text) in enumerate(turns):
        said = text.strip(" \t\n\v\f\r")
        found.append("blank" if not said else "duplicate" if (role, text) in turns[:i] else "" if said[-1] in ".!?" else "truncated")
    return found


def every_repair(turns: list[tuple[str, str]]):
    """Each way to repair a short conversation: cost, audit, lines."""
    def edits(turn, fault):
        yield 3, "D", ()
        if fault not in ("blank", "duplicate"):
            more = fault == "truncated"
            yield more, "K", (turn,)
            yield from ((2 + more, "R", ((role, turn[1]),)) for role in ("user", "assistant"))

    def inserts():
        return [(2 * len(roles), "I" * len(roles), tuple((r, "") for r in roles)) for roles in INSERTS]

    steps = [inserts()]
    for turn, fault in zip(turns, faults(turns)):
        steps += [list(edits(turn, fault)), inserts()]
    for way in itertools.product(*steps):
        lines = [line for _, _, more in way for line in more]
        if LEGAL.fullmatch("".join(role[:1] or "-" for role, _ in lines)):
            yield sum(w[0] for w in way), "".join(w[1] for w in way), lines


def made_turns(rng: random.Random, n: int) -> list[tuple[str, str]]:
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
             rng.choice(["Yes.", "No!", "And then", " \n", "", f"Number {rng.random()}?", "cut off "])) for _ in range(n)]


def rows_of(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(conv_id, turn, role, text, "clash") for conv_id, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return rows


@pytest.mark.parametrize("piece_turns", [1, 20_000])
def test_the_cheapest_of_all_repairs_is_found(spark, piece_turns):
    rng = random.Random(8)
    made = {i: made_turns(rng, 1 + i % 3) for i in range(60)}
    found = turn_repair.audit_conversations(spark.createDataFrame(rows_of(made), SCHEMA), piece_turns).collect()
    assert len(found) == len(made)
    for row in found:
        turns = made[row.conv_id]
        cost, audit, lines = min(every_repair(turns), key=lambda r: r[:2])
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == 0


def test_pieces_of_long_conversations_fit_together(spark):
    """Runs of unknown roles, of copies and of blank turns lie over several pieces."""
    rng = random.Random(3)
    made = {i: made_turns(rng, 150) for i in range(3)}
    made[3] = [("tool", f"{i}.") for i in range(41)] + [("user", "Why?")]
    made[4] = [("system", "Be kind.")] + [("user", "Hello.")] * 70 + [("assistant", "Hi.")]
    made[5] = [("user", "")] * 50
    turns = spark.createDataFrame(rows_of(made), SCHEMA).repartition(4)
    whole, cut = ({r.conv_id: r for r in turn_repair.audit_conversations(turns, n).collect()} for n in (20_000, 7))
    assert whole == cut and len(whole) == len(made)
    assert whole[4].audit == "KK" + "D" * 69 + "K" and whole[5].audit == "D" * 50


def test_missing_and_repeated_numbers(spark):
    rows = [(1, 5, "assistant", "Two.", ""), (1, None, "user", "One.", ""), (1, 2, "user", "Zero.", ""), (1, 2, "user", "Zero.", ""),
            (2, None, None, None, None), (None, 1, "user", "Who?", None)]
    found = {r.conv_id: r for r in turn_repair.audit_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].gaps, found[1].duplicate, found[1].audit) == (2, 1, "KIKDK")
    assert (found[2].gaps, found[2].blank, found[2].audit) == (0, 1, "D")
    assert found[None].audit == "KI"


def test_no_turns_at_all(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert turn_repair.audit_conversations(nothing).count() == turn_repair.repair_conversations(nothing).count() == 0


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 0, "user", "Why", ""), (1, 1, "user", "Because.", ""), (1, 2, "assistant", "x" * 300_000 + ".", "")]
    found = turn_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (found.edits, found.cost) == ("DKK", 3)
    assert found.roles == ["user", "assistant"] and found.texts == ["Because.", "x" * 300_000 + "."]
