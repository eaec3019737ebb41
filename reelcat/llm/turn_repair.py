"""Repair of damaged conversations by a parallel Viterbi search.

A repaired conversation may begin with a system turn and then alternates between
user and assistant, or is empty.  Each turn is kept (K, free), given the role that
is due (R, 2), or deleted (D, 3); a turn with the role that is due and an empty
text may be inserted anywhere (I, 2).  Blank turns and duplicates must be deleted,
and every truncated turn that stays costs 1.  Of the cheapest repairs the one with
the least audit, the letters of its edits in order, is taken.

Turns are sorted into range partitions and cut into pieces, so a conversation of
any length is spread over many tasks.  A piece computes backwards what each state
of the repair still costs, first from a guess at its right end.  While a piece to
the right gives other costs than were guessed, a fix-up pass computes the piece
again, until its costs differ from the earlier ones by a constant only: from there
on nothing changes.  Then the costs lead forwards through the edits, and the state
at which a piece begins is settled in the same way.  Usually a few turns are enough
to forget the guess.  Only turns whose roles are all unknown keep it, so a run of
them over n pieces takes n passes.

Turns are in order of their number, NULL first, equal numbers by role and text.  A
NULL role or text counts as empty.  White space is that of ASCII.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcat.llm import tables
from reelcat.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
#: Turns and characters of text at which a piece is full.
PIECE_TURNS, PIECE_CHARS = 20_000, 4_000_000

#: What the repaired turns so far end in.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that is due in each state, which is also the next state.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Where a turn that keeps its role leads to, by its initial and the state.
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: What it costs to end in each state: missing turns are inserted.
END = "0420"
ENDINGS = ("", "II", "I", "")

#: Initials of the roles of two turns in a row.
LEGAL = ("su", "ua", "au")

#: Marks of a turn: its initial (``o``: none of the three), as a capital if it is
#: truncated; ``b`` and ``d`` for blank turns and duplicates.
BLANK, DUPLICATE = "b", "d"

PIECE = ("conv_id long, part int, open boolean, marks string, digests array<binary>, illegal long, first string, last string, "
         "roles array<string>, texts array<string>")
REPAIRED = ("conv_id long, piece long, open boolean, blank long, duplicate long, truncated long, illegal long, cost long, "
            "edits string, roles array<string>, texts array<string>")


@functools.cache
def ways(mark: str, state: int) -> list[tuple[str, int, int]]:
    """All sensible edits up to and with a turn: letters, cost, next state."""
    found = []
    for inserts in range(3):  # with more, a state comes back
        letters, cost = "I" * inserts, 2 * inserts
        found.append((letters + "D", cost + 3, state))
        if mark not in (BLANK, DUPLICATE):
            cost += mark.isupper()
            found.append((letters + "R", cost + 2, DUE[state]))
            if (mark.lower(), state) in KEPT:
                found.append((letters + "K", cost, KEPT[mark.lower(), state]))
        state = DUE[state]
    return found


@functools.cache
def costs_before(costs: str, mark: str) -> str:
    """What each state still costs before a turn, given that after it; one digit
    a state, of which the least is 0."""
    totals = [min(cost + int(costs[after]) for _, cost, after in ways(mark, state)) for state in range(4)]
    return "".join(str(t - min(totals)) for t in totals)


@functools.cache
def best_way(costs: str, mark: str, state: int) -> tuple[str, int]:
    """The cheapest edits for a turn, of these the least letters, and the next state."""
    letters, _, after = min(ways(mark, state), key=lambda w: (w[1] + int(costs[w[2]]), w[0]))
    return letters, after


def search(marks: str, right: str, guess: str | None, result: str | None) -> str:
    """The costs at the left end of a piece from those at its right end.  ``guess``
    and ``result`` are those of an earlier pass: once both agree, so do the ends."""
    for mark in reversed(marks):
        if right == guess:
            return result
        right = costs_before(right, mark)
        guess = guess and costs_before(guess, mark)
    return right


def mark_repeats(marks: str, repeats: list[int] | None) -> str:
    """The marks of a piece when turns at these places repeat one of an earlier piece."""
    changed = list(marks)
    for place in repeats or ():
        changed[place] = DUPLICATE
    return "".join(changed)


def trace(marks: str, right: str, state: int) -> tuple[list[str], int]:
    """The edits of each turn of a piece and the state that they lead to."""
    costs = [right]
    for mark in reversed(marks[1:]):
        costs.append(costs_before(costs[-1], mark))
    edits = []
    for mark in marks:
        letters, state = best_way(costs.pop(), mark, state)
        edits.append(letters)
    return edits, state


def state_after(marks: str, right: str, state: int, guess: int | None, result: int | None) -> int:
    """Where a piece leads to; known if an earlier pass began in the same state."""
    return result if state == guess else trace(marks, right, state)[1]


def equal_turns_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that repeat within a batch as one, with their number: ``copies``."""
    for batch in batches:
        once = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([([], "count_all")])
        yield from once.rename_columns([*batch.schema.names, "copies"]).to_batches()


class Piece:
    """Neighbouring turns of a conversation, as they are read."""

    def __init__(self, conv_id: int, part: int = 0, last: str | None = None) -> None:
        self.conv_id, self.part, self.open, self.chars = conv_id, part, part > 0, 0
        self.marks, self.digests, self.roles, self.texts = [], [], [], []
        self.illegal, self.first, self.last, self.seen = 0, None, last, set()

    def add(self, role: str, text: str) -> None:
        initial = role[:1]
        if self.last is None:  # the turn before it, if any, is in another partition
            self.first = initial
        else:
            self.illegal += self.last + initial not in LEGAL
        self.last = initial
        said, digest = text.rstrip(WHITE_SPACE), xxhash.xxh3_128_digest(f"{role}\0{text}")
        mark = initial if initial in ("s", "u", "a") else "o"
        if not said:
            mark = BLANK
        elif digest in self.seen:
            mark = DUPLICATE
        elif said[-1] not in ".!?":
            mark = mark.upper()
        self.seen.add(digest)
        stays = mark not in (BLANK, DUPLICATE)
        self.marks.append(mark)
        self.digests.append(digest if stays else None)
        self.roles.append(role if stays else None)
        self.texts.append(text if stays else None)
        self.chars += len(text) * stays

    def row(self) -> tuple:
        return (self.conv_id, self.part, self.open, "".join(self.marks), self.digests if self.open else None, self.illegal,
                self.first, self.last, self.roles, self.texts)


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(list(zip(*rows)) or [[]] * len(schema), schema)], schema=schema)


PIECE_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("open", pa.bool_()), ("marks", pa.string()), ("digests", pa.list_(pa.binary())),
    ("illegal", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
REPAIRED_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("open", pa.bool_()), *((n, pa.int64()) for n in (
        "blank", "duplicate", "truncated", "illegal", "cost")),
    ("edits", pa.string()), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])


def cut_into_pieces(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Pieces of conversations in order of ``piece``.  Only an ``open`` one may have
    neighbours: those at the ends of a partition, and parts of long conversations."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, first = None, True
        for batch in batches:
            done = []
            for conv_id, _, role, text, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for _ in range(copies):
                    if piece and piece.conv_id != conv_id:
                        piece.open |= first
                        done.append(piece.row())
                        piece, first = None, False
                    elif piece and (len(piece.marks) >= piece_turns or piece.chars >= PIECE_CHARS):
                        piece.open = True
                        done.append(piece.row())
                        piece = Piece(conv_id, piece.part + 1, piece.last)
                    piece = piece or Piece(conv_id)
                    piece.add(role or "", text or "")
            if done:
                yield batch_of(done, PIECE_SCHEMA)
        if piece:
            piece.open = True
            yield batch_of([piece.row()], PIECE_SCHEMA)

    rows = turns.select("conv_id", "turn", "role", "text").mapInArrow(
        equal_turns_once, "conv_id long, turn long, role string, text string, copies long")
    order = ["conv_id", "turn", "role", "text"]
    # the beginning of a text is enough to part turns with equal numbers
    spread = rows.repartitionByRange(*order[:3], F.substring("text", 1, 50)).sortWithinPartitions(*order)
    return spread.mapInArrow(pieces, PIECE).withColumn("piece", F.monotonically_increasing_id())


def settle(pieces: DataFrame, start: str, result: str, given: Column, run: Callable[[str, str], Column]) -> DataFrame:
    """Run the pieces from what their neighbours give until each of them began with
    just that.  Adds ``start`` and ``result``, as text."""
    pieces = pieces.withColumns({start: F.lit(None).cast("string"), result: F.lit(None).cast("string")})
    while True:
        pieces = pieces.withColumn("given", given)
        if pieces.where(~F.col("given").eqNullSafe(F.col(start))).isEmpty():
            return pieces.drop("given")
        pieces = materialize(pieces.withColumn(result, run(start, result)).withColumn(start, F.col("given")).drop("given"))


def join_open_pieces(pieces: DataFrame) -> DataFrame:
    """For each open piece what it must know of its neighbours: its ``marks``,
    the costs at its right end, the ``state`` at its left end, whether it ``ends``
    its conversation, and ``illegal``, whether its first turn can't follow."""
    pieces = pieces.where("open").select("conv_id", "piece", "marks", "digests", "first", "last")
    turns = pieces.select("conv_id", "piece", F.posexplode("digests").alias("place", "digest")).where("digest is not null")
    firsts = (turns.groupBy("conv_id", "digest").agg(F.min("piece").alias("first_piece"), F.max("piece").alias("last_piece"))
              .where("first_piece < last_piece").select(F.col("conv_id").alias("conv"), "digest", "first_piece"))
    repeats = (turns.join(firsts, turns["conv_id"].eqNullSafe(firsts["conv"]) & (turns["digest"] == firsts["digest"]))
               .where("piece > first_piece").groupBy("piece").agg(F.collect_list("place").alias("repeats")))
    marks = F.udf(mark_repeats, "string", useArrow=True)("marks", "repeats")
    order = Window.partitionBy("conv_id").orderBy("piece")
    before = F.lag("last").over(order)
    pieces = materialize(pieces.drop("digests").join(repeats, "piece", "left").select(
        "conv_id", "piece", marks.alias("marks"), F.lead("piece").over(order).isNull().alias("ends"),
        F.coalesce(F.concat(before, "first").isin(*LEGAL) == F.lit(False), F.lit(False)).cast("long").alias("illegal")))

    # pieces whose turns must all be deleted change neither costs nor states
    search_again = F.udf(search, "string", useArrow=True)
    go_on = F.udf(lambda m, r, s, g, a: str(state_after(m, r, int(s), g and int(g), a)), "string", useArrow=True)
    chain = settle(pieces.where(F.col("marks").rlike(f"[^{BLANK}{DUPLICATE}]")), "right", "left",
                   F.coalesce(F.lead("left").over(order), F.lit(END)), lambda start, result: search_again("marks", "given", start, result))
    chain = settle(chain, "state", "after", F.coalesce(F.lag("after").over(order), F.lit(str(START))),
                   lambda start, result: go_on("marks", "right", "given", start, result))
    known = pieces.join(chain.select("piece", "right", "state", "after"), "piece", "left")
    passed_on = F.last("after", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return known.select("piece", "marks", "ends", "illegal", F.coalesce("right", F.lit(END)).alias("right"),
                        F.coalesce("state", passed_on, F.lit(str(START))).cast("int").alias("state"))


def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for piece in batch.to_pylist():
            marks, state, roles, texts = piece["marks"], piece["state"], [], []
            edits, after = trace(marks, piece["right"], state)
            if piece["ends"]:
                edits.append(ENDINGS[after])
            for letters, role, text in zip(edits, [*piece["roles"], None], [*piece["texts"], None]):
                for letter in letters:
                    if letter != "D":
                        roles.append(role if letter == "K" else ROLES[DUE[state]])
                        texts.append("" if letter == "I" else text)
                        state = KEPT[role[:1], state] if letter == "K" else DUE[state]
            audit, truncated = "".join(edits), [m.isupper() for m in marks]
            cost = 3 * audit.count("D") + 2 * (audit.count("I") + audit.count("R")) + sum(
                t and e[-1] != "D" for t, e in zip(truncated, edits))
            rows.append((piece["conv_id"], piece["piece"], piece["open"], marks.count(BLANK), marks.count(DUPLICATE), sum(truncated),
                         piece["illegal"], cost, audit, roles, texts))
        yield batch_of(rows, REPAIRED_SCHEMA)


def repair_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text).

    Returns pieces of repaired conversations, in order of ``piece``: the ``roles``
    and ``texts`` of their turns, the ``edits``, their ``cost``, and how many turns
    were ``blank``, ``duplicate``, ``truncated`` or of a role that can't follow the
    one before (``illegal``).  A piece that isn't ``open`` is a whole conversation."""
    pieces = materialize(cut_into_pieces(turns, piece_turns))
    rest = ["conv_id", "piece", "open", "roles", "texts"]
    whole = pieces.where("not open").select(*rest, "marks", F.lit(True).alias("ends"), "illegal", F.lit(END).alias("right"),
                                            F.lit(START).alias("state"))
    known = join_open_pieces(pieces).withColumnRenamed("illegal", "more")
    parts = (pieces.where("open").select(*rest, F.col("illegal").alias("own")).join(tables.sized_broadcast(known, 1_000), "piece")
             .select(*rest, "marks", "ends", (F.col("own") + F.col("more")).alias("illegal"), "right", "state"))
    return whole.mapInArrow(repaired, REPAIRED).union(parts.mapInArrow(repaired, REPAIRED))


COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
SUMMARY_SCHEMA = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in COUNTS), ("audit", pa.string()),
                            ("repaired_sha256", pa.string())])


def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its pieces in order, of which few are held at a time."""
    conv_id, counts, edits, text = None, None, [], None

    def row() -> tuple:
        return conv_id, *counts, "".join(edits), text.hexdigest()

    for batch in batches:
        done = []
        for piece in batch.to_pylist():
            if counts is None or piece["conv_id"] != conv_id:
                if counts:
                    done.append(row())
                conv_id, counts, edits, text, begun = piece["conv_id"], [0] * len(COUNTS), [], hashlib.sha256(), False
            counts = [n + piece[c] for n, c in zip(counts, COUNTS)]
            edits.append(piece["edits"])
            if piece["body"]:
                text.update(("\n" * begun + piece["body"]).encode())
                begun = True
        if done:
            yield batch_of(done, SUMMARY_SCHEMA)
    if counts:
        yield batch_of([row()], SUMMARY_SCHEMA)


def audit_conversations(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """Per conversation of ``turns``: ``gaps`` (missing numbers between its first and
    last turn), the counts of ``repair_conversations``, the ``audit`` (letters of its
    edits) and a digest of the repaired ``role:text`` lines."""
    body = F.array_join(F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit(":"), text)), "\n")
    pieces = repair_conversations(turns, piece_turns).withColumn("body", body)
    whole = pieces.where("not open").select("conv_id", *COUNTS, F.col("edits").alias("audit"), F.sha2("body", 256).alias("repaired_sha256"))
    parts = (pieces.where("open").select("conv_id", "piece", *COUNTS, "edits", "body").repartition("conv_id")
             .sortWithinPartitions("conv_id", "piece").mapInArrow(summed_up, whole.schema))
    gaps = turns.groupBy(F.col("conv_id").alias("conv")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    found = whole.union(parts)
    return found.join(gaps, found["conv_id"].eqNullSafe(gaps["conv"])).select("conv_id", "gaps", *COUNTS, "audit", "repaired_sha256")
