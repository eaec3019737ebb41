"""Repeated passages, found with enhanced suffix arrays over shuffled text.

Every string of ``least`` bytes has an anchor: the leftmost of its shorter
strings with the smallest hash.  Equal strings have equal anchors, so a text is
cut into passages, each with the strings that share one anchor, and passages
meet by anchor.  Where equal passages meet, all but the first are repeats as a
whole.  Where different ones meet, their text is fetched and a suffix array is
built over it.  A stack scan of the common-prefix lengths of neighbours gives
the tree of common-prefix intervals, and an interval whose suffixes are preceded
by different bytes is a maximal repeat: a group with all its occurrences.

A repeat that is longer than a passage comes as several groups that overlap.
Texts are taken as UTF-8, NULL as empty.  Positions count bytes.  Of the
occurrences of a string the first is that of the smallest doc_id (NULL before
all others), then the earliest in the text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.llm import tables
from reelcat.llm.near_duplicates import mixed
from reelcat.session import materialize

LEAST, ANCHOR = 100, 32
#: Texts are cut in blocks of so many bytes, and suffix arrays span about as many.
BLOCK_BYTES = 1 << 20
#: An anchor with more different passages than this is divided by single strings.
CROWD = 5_000
NO_ID = -(1 << 63)


@functools.cache
def constants() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for every byte, and the powers of an odd number and of
    its inverse, with which any substring's hash comes from running sums."""
    factor = 0x9E3779B97F4A7C15
    powers = [np.full(BLOCK_BYTES * 2 + 1, f, np.uint64) for f in (factor, pow(factor, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.cumprod(p, out=p)
    return np.random.default_rng(3).integers(0, 1 << 64, 256, dtype=np.uint64), *powers


class Hashes:
    """Hashes of all substrings of up to twice BLOCK_BYTES bytes."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = constants()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        return (self.sums[starts + sizes] - self.sums[starts]) * self.inverse[starts]


def passages_of(data: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Cut joined texts, which end at ``ends``, into passages: anchor, content
    hash, start and size of each."""
    none = np.zeros(0, np.int64)
    if len(data) < least:
        return none.view(np.uint64), none.view(np.uint64), none, none
    hashes = Hashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    grams = mixed(hashes.of(places, ANCHOR))
    low = np.uint64((1 << 22) - 1)
    smallest = (grams & ~low) | places.astype(np.uint64)  # the leftmost of equal ones wins
    width, span = least - ANCHOR + 1, 1
    while 2 * span <= width:
        smallest, span = np.minimum(smallest[:-span], smallest[span:]), 2 * span
    if span < width:
        smallest = np.minimum(smallest[:span - width], smallest[width - span:])
    anchors = (smallest & low).astype(np.int64)
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))[:len(anchors)]
    whole = np.arange(len(anchors)) + least <= ends[text]
    new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])))
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(anchors))) + least - 1
    starts, sizes = starts[whole[starts]], sizes[whole[starts]]
    return grams[anchors[starts]], hashes.of(starts, sizes), starts, sizes


def cut(texts: list[bytes], least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Passages of texts: number of the text, anchor, content, start, size."""
    def cut_block(block: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        ends = np.cumsum([len(b[2]) for b in block])
        anchors, contents, starts, sizes = passages_of(np.frombuffer(b"".join(b[2] for b in block), np.uint8), ends, least)
        piece = np.searchsorted(ends, starts, side="right")
        offsets = np.array([b[1] for b in block]) - ends + [len(b[2]) for b in block]
        return np.array([b[0] for b in block])[piece], anchors, contents, starts + offsets[piece], sizes

    block, size = [], 0
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - least + 1, 0), BLOCK_BYTES):  # pieces share all strings across their seam
            block.append((number, at, text[at:at + BLOCK_BYTES + least - 1]))
            size += len(block[-1][2])
            if size >= BLOCK_BYTES - least:
                yield cut_block(block)
                block, size = [], 0
    if block:
        yield cut_block(block)


def maximal_repeats(passages: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """The maximal repeats of at least so many bytes among passages.

    Returns the suffixes in order, as the number of a passage and a start in it,
    and the repeats: their hash, their length, and the first and last suffix
    that begin with them."""
    text = b"".join(passages)
    bounds = np.cumsum([0, *map(len, passages)])
    hashes = Hashes(np.frombuffer(text, np.uint8))
    counts = np.maximum(np.diff(bounds) - least + 1, 0)
    owner = np.repeat(np.arange(len(passages)), counts)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[owner]
    # a suffix whose first bytes occur once can't be in a repeat
    _, which, often = np.unique(hashes.of(starts, least), return_inverse=True, return_counts=True)
    owner, starts = owner[often[which] > 1], starts[often[which] > 1]
    ends = bounds[owner + 1]
    suffixes = [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    order = np.array(sorted(range(len(suffixes)), key=suffixes.__getitem__), np.int64)
    owner, starts, ends = owner[order], starts[order], ends[order]

    # common-prefix lengths of neighbours, by bisection on hashes
    low = np.zeros(max(len(order) - 1, 0), np.int64)
    high = np.minimum(ends[1:] - starts[1:], ends[:-1] - starts[:-1])
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes.of(starts[1:], middle) == hashes.of(starts[:-1], middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)

    # how often the byte before a suffix differs from that before its neighbour;
    # a passage's first suffix may be preceded by anything
    before = np.frombuffer(text, np.uint8)[starts - 1]
    edge = starts == bounds[owner]
    differs = np.zeros(len(order), np.int64)
    np.cumsum(edge[1:] | edge[:-1] | (before[1:] != before[:-1]), out=differs[1:])
    differs = differs.tolist()

    found, open_intervals = [], []  # of the latter the common length and the first suffix
    for last, length in enumerate([*low.tolist(), 0][:len(order)]):
        first = last
        while open_intervals and open_intervals[-1][0] > length:
            common, first = open_intervals.pop()
            if differs[last] > differs[first]:
                found.append((common, first, last))
        if length >= least and (not open_intervals or open_intervals[-1][0] < length):
            open_intervals.append((length, first))
    sizes, firsts, lasts = np.array(found, np.int64).reshape(-1, 3).T
    return owner, starts - bounds[owner], hashes.of(starts[firsts], sizes), sizes, firsts, lasts


PASSAGES = "anchor long, content long, doc long, tag int, start int, size int, decided boolean"
GROUPS = "repeat long, size int, doc long, tag int, start int, first boolean"


def cut_documents(docs: DataFrame, least: int) -> DataFrame:
    """All passages of all documents.  Passages that repeat an earlier one of the
    same batch are ``decided`` already and need not meet the others."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(cut([t.encode("utf-8", "surrogatepass") for t in tables.texts(batch)], least))
            if not found:
                continue
            number, anchor, content, start, size = map(np.concatenate, zip(*found))
            doc, tag = (batch.column(c).to_numpy(zero_copy_only=False)[number] for c in ("doc", "tag"))
            order = np.lexsort((start, tag, doc, content, anchor))
            a, b = order[1:], order[:-1]
            same = (anchor[a] == anchor[b]) & (content[a] == content[b])
            again = (doc[a] == doc[b]) & (tag[a] == tag[b]) & (start[a] == start[b])  # a repeated row
            decided = np.zeros(len(order), bool)
            firsts = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), np.arange(len(order)), 0))
            lead = order[firsts]
            decided[order] = (doc[order] != doc[lead]) | (tag[order] != tag[lead]) | (start[order] != start[lead])
            keep = np.ones(len(order), bool)
            keep[a[same & again]] = False
            anchor = np.where(decided, mixed(doc.astype(np.uint64) + start.astype(np.uint64)), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[keep]) for c in (anchor.view(np.int64), content.view(np.int64), doc, tag,
                                             start.astype(np.int32), size.astype(np.int32), decided)],
                names=["anchor", "content", "doc", "tag", "start", "size", "decided"])

    return docs.mapInArrow(rows, PASSAGES)


def merged(spans: DataFrame) -> DataFrame:
    """Spans (doc, tag, start, size) of each text without overlaps, in order:
    ``doc``, ``tag`` and ``spans``, an array of (start, end)."""
    spans = spans.withColumn("end", F.col("start") + F.col("size"))
    text = Window.partitionBy("doc", "tag").orderBy("start", "end")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    return (spans.withColumn("opens", opens).withColumn("run", F.sum("opens").over(text.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "tag", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .groupBy("doc", "tag").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def identified(docs: DataFrame) -> DataFrame:
    """``doc`` and ``tag`` tell texts apart even if ids are missing or repeat."""
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.hash("text").alias("tag"), "text")


def meet(docs: DataFrame, least: int) -> DataFrame:
    """The passages that others equal or share an anchor with: ``whole`` if an
    equal one comes earlier, and ``crowded`` if the anchor has very many."""
    alike = Window.partitionBy("anchor", "content").orderBy("doc", "tag", "start")
    anchor = Window.partitionBy("anchor")
    return (cut_documents(docs, least).repartition("anchor").withColumn("place", F.rank().over(alike))
            .withColumns({"different": F.min("content").over(anchor) != F.max("content").over(anchor),
                          "crowded": F.sum((F.col("place") == 1).cast("int")).over(anchor) > CROWD})
            .withColumn("whole", F.col("decided") | (F.col("place") > 1)).where("whole or different")
            .select("anchor", "doc", "tag", "start", "size", "whole", "crowded"))


def group_repeats(docs: DataFrame, passages: DataFrame, least: int) -> DataFrame:
    """The maximal repeats among different passages that share an anchor, a row
    for each occurrence: ``repeat`` (the hash of its bytes), ``size``, ``doc``,
    ``tag``, ``start`` and whether it is the ``first``."""
    wanted = passages.groupBy("doc", "tag").agg(F.collect_list(F.struct("anchor", "start", "size", "crowded")).alias("passages"))
    # of a crowded anchor every single string goes its own way
    places = F.when(F.col("p.crowded"), F.sequence("p.start", F.col("p.start") + F.col("p.size") - least)).otherwise(F.array("p.start"))
    size = F.when(F.col("p.crowded"), least).otherwise(F.col("p.size"))
    rows = (docs.select("doc", "tag", F.coalesce("text", F.lit("")).cast("binary").alias("data")).join(wanted, ["doc", "tag"])
            .select("doc", "tag", "data", F.explode("passages").alias("p")).select("*", F.explode(places).alias("start"))
            .select("doc", "tag", "start", "p", F.substring("data", F.col("start") + 1, size).alias("bytes"))
            .select(F.when(F.col("p.crowded"), F.xxhash64("bytes")).otherwise(F.col("p.anchor")).alias("key"), "doc", "tag", "start", "bytes"))

    def grouped(block: list[tuple]) -> pa.RecordBatch:
        owner, inside, repeat, size, first, last = maximal_repeats([r[4] for r in block], least)
        doc, tag, start = (np.array([r[k] for r in block], np.int64)[owner] for k in (1, 2, 3))
        start = start + inside
        age = np.empty(len(owner), np.int64)
        age[np.lexsort((start, tag, doc))] = np.arange(len(owner))
        counts = last - first + 1
        heads = np.cumsum(counts) - counts
        group = np.repeat(np.arange(len(counts)), counts)
        member = np.arange(len(group)) - heads[group] + first[group]
        oldest = np.minimum.reduceat(age[member], heads) if len(heads) else heads
        return pa.RecordBatch.from_arrays(
            [pa.array(repeat.view(np.int64)[group]), pa.array(size[group].astype(np.int32)), pa.array(doc[member]),
             pa.array(tag[member].astype(np.int32)), pa.array(start[member].astype(np.int32)), pa.array(age[member] == oldest[group])],
            names=["repeat", "size", "doc", "tag", "start", "first"])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if block and row[:4] == block[-1][:4]:
                    continue  # a repeated row
                if held + len(row[4]) > BLOCK_BYTES and (row[0] != block[-1][0] or held > 2 * BLOCK_BYTES - 4 * least):
                    yield grouped(block)
                    # only equal strings of a crowded anchor fill a block alone: the first of them stays
                    block = [next(r for r in block if r[0] == row[0])] if row[0] == block[-1][0] else []
                    held = sum(len(r[4]) for r in block)
                block.append(row)
                held += len(row[4])
        if block:
            yield grouped(block)

    return rows.repartition("key").sortWithinPartitions("key", "doc", "tag", "start").mapInArrow(groups, GROUPS)


def find_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Per text (``doc``, ``tag``) the ``spans`` (start, end) that repeat, in
    strings of at least ``least`` bytes, what starts earlier."""
    passages = materialize(meet(docs, least))
    groups = group_repeats(docs, passages.where("not whole"), least)
    return merged(passages.where("whole").select("doc", "tag", "start", "size")
                  .union(groups.where("not first").select("doc", "tag", "start", "size").distinct()))


def remove_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``,
    and what is left of the text as ``kept`` bytes."""
    docs = identified(docs)
    spans = tables.sized_broadcast(materialize(find_repeats(docs, least)))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.encode("utf-8", "surrogatepass") for t in tables.texts(batch)]
            cuts = [[(s["start"], s["end"]) for s in spans or ()] for spans in batch.column("spans").to_pylist()]
            kept = [b"".join(text[a:b] for a, b in zip([0, *(c[1] for c in cut)], [*(c[0] for c in cut), len(text)]))
                    for text, cut in zip(texts, cuts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, texts), pa.int64()),
                 pa.array([len(t) - len(k) for t, k in zip(texts, kept)], pa.int64()), pa.array(map(len, cuts), pa.int64()),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.join(spans, ["doc", "tag"], "left").select("doc_id", "text", "spans")
            .mapInArrow(cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def report_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``documents`` without repeated passages."""
    return remove_repeats(tables.read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
