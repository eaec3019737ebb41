"""Near-duplicate documents by MinHash.

The minima of many universal hash functions over a document's word shingles are
cut into bands; documents that agree on a band share a bucket and may be alike.
Within each bucket signatures are compared, and documents that agree on enough
minima become candidates; sharing a bucket alone ties no documents together.
Candidates that hang together form a group, in which pairs are confirmed on their
full shingle sets, and the confirmed links give connected components.

Two documents are linked if the intersection of their shingle sets is at least
``percent`` of the union.  A pair at 80 % shares no band with a chance below one
in a million; everything after the bands is exact.  A bucket or group too large for
one task is cut into blocks, and every two blocks meet in one.

Words are separated by ASCII white space, A to Z count as a to z.  A text of
fewer words than a shingle is one shingle; NULL texts and texts without words
have none and are linked with nothing.  Rows with the same ``doc_id`` count as
one document; rows without one are linked with nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.llm import tables
from reelcat.llm.components import components
from reelcat.session import materialize

BANDS, ROWS = 48, 6
#: Pairs at 80 % agree on fewer minima with a chance below one in a billion.
LEAST_AGREEMENT = 0.65
#: Shingles that a block holds at most, about.
BLOCK_SHINGLES = 3_000_000
#: Signatures of a bucket that a block holds at most, about.
BLOCK_SIGNATURES = 30_000
CACHED_WORDS = 100_000


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            tables.forget_oldest(self)
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


@functools.cache
def word_hashes() -> WordHashes:
    return WordHashes()


@functools.cache
def multipliers() -> tuple[np.ndarray, np.ndarray]:
    drawn = np.random.default_rng(20).integers(0, 1 << 32, (2, BANDS * ROWS, 1), dtype=np.uint32)
    return drawn[0] | np.uint32(1), drawn[1]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    found = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(word_hashes().__getitem__, found), np.uint64, len(found))
    size = min(words, len(hashes))
    if not size:
        return hashes
    shingles = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        shingles = mixed(shingles + hashes[k:len(hashes) - size + 1 + k])
    return np.unique(shingles)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a set."""
    factors, shifts = multipliers()
    values = shingles.astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 1024):  # so that the products stay in the CPU's cache
        np.minimum(least, (factors * values[i:i + 1024] + shifts).min(axis=1), out=least)
    return least


def band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in signature.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mixed(keys + row)
    return keys.view(np.int64)


def short_form(signature: np.ndarray) -> bytes:
    """The last byte of each minimum: two different ones agree by chance in 1 of 256."""
    return signature.astype(np.uint8).tobytes()


def sign(docs: DataFrame, words: int) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_key`` (a digest of the shingle set),
    ``signature`` and ``bands`` (the keys of its buckets; none without shingles)."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            sets = [shingle_set(text, words) for text in tables.texts(batch)]
            least = [minima(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
                 pa.array([None if m is None else short_form(m) for m in least], pa.binary()),
                 pa.array([None if m is None else band_keys(m) for m in least], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "signature", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        signed, "doc_id long, n_shingles long, set_key binary, signature binary, bands array<long>")


def spanning_links(count: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``count`` items which are connected.  ``alike(one,
    others)`` tells which others are linked with one; it is asked about every pair
    unless both are known to be connected already."""
    left, known = np.arange(count), []
    while len(left):
        if not known:
            known, left = [left[0]], left[1:]
        one = known.pop()
        if len(left):
            linked = alike(one, left)
            found = left[linked].tolist()
            yield from ((one, other) for other in found)
            known += found
            left = left[~linked]


def agree(signatures: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    return (signatures[others] == signatures[one]).mean(axis=1) >= LEAST_AGREEMENT


def meet(rows: DataFrame, group: str) -> DataFrame:
    """Deal the rows of each group to its ``blocks`` blocks and bring every two blocks
    together, as the rows of one ``group``, ``low`` and ``high`` in a partition."""
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    pairs = (rows.withColumn("block", block).select("*", other)
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "block", "other"))
    return pairs.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def find_candidates(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect documents which share a bucket and agree on
    enough minima.  ``sets`` has ``doc_id``, ``signature`` and ``bands``.

    Near-copies share many buckets; of buckets with the same documents one is read."""
    buckets = sets.select("doc_id", F.explode("bands").alias("bucket"))
    member = F.xxhash64("doc_id")
    same = {"n": F.count("*"), "first": F.min("doc_id"), "last": F.max("doc_id"),
            "digest": F.sum(F.shiftright(member, 32)), "digest2": F.sum(member.bitwiseAND(0xFFFFFFFF))}
    shared = (buckets.groupBy("bucket").agg(*[value.alias(name) for name, value in same.items()])
              .where("first < last").groupBy(*same).agg(F.min("bucket").alias("bucket"))
              .select("bucket", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int").alias("blocks")))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.gathered(near_pairs(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*batch)], names=["a", "b"])

    def near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for rows in groups_of(batches, ["bucket", "low", "high"]):
            ids = rows["doc_id"]
            signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(ids), -1)
            for one, other in spanning_links(len(ids), functools.partial(agree, signatures)):
                yield ids[one], ids[other]

    members = buckets.join(shared, "bucket").join(sets.select("doc_id", "signature"), "doc_id")
    return meet(members, "bucket").mapInArrow(linked, "a long, b long")


def links_within(ids: list[int], sets: list[np.ndarray], signatures: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all documents of a block which are connected in it."""
    sizes = np.array([len(s) for s in sets])
    values, starts = np.concatenate(sets), np.cumsum(sizes) - sizes

    def linked(one: int, others: np.ndarray) -> np.ndarray:
        alike = agree(signatures, one, others)
        some = others[alike]
        if len(some):
            places = np.repeat(starts[some] - (np.cumsum(sizes[some]) - sizes[some]), sizes[some])
            hashes = values[places + np.arange(len(places))]
            at = np.searchsorted(sets[one], hashes)
            same = sets[one][np.minimum(at, sizes[one] - 1)] == hashes
            common = np.add.reduceat(same, np.cumsum(sizes[some]) - sizes[some], dtype=np.int64)
            alike[alike] = 100 * common >= percent * (sizes[some] + sizes[one] - common)
        return alike

    return ((ids[one], ids[other]) for one, other in spanning_links(len(ids), linked))


def confirm(docs: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """The links ``a``, ``b`` among documents of the same group.  ``groups`` has
    ``node`` (a doc_id), ``component`` and ``n_shingles``."""
    sizes = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "blocks")

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            sets = [shingle_set(text, words) for text in tables.texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("component"), batch.column("blocks"),
                 pa.array([s.tobytes() for s in sets], pa.binary()),
                 pa.array([short_form(minima(s)) for s in sets], pa.binary())],
                names=["doc_id", "component", "blocks", "shingles", "signature"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in groups_of(batches, ["component", "low", "high"]):
            sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
            full = [i for i, s in enumerate(sets) if len(s)]
            if len(full) > 1:
                signatures = np.frombuffer(b"".join(rows["signature"][i] for i in full), np.uint8).reshape(len(full), -1)
                found = list(links_within([rows["doc_id"][i] for i in full], [sets[i] for i in full], signatures, percent))
                yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    texts = docs.select("doc_id", "text").join(tables.sized_broadcast(members), "doc_id")
    prepared_rows = texts.mapInArrow(prepared, "doc_id long, component long, blocks int, shingles binary, signature binary")
    return meet(prepared_rows, "component").mapInArrow(linked, "a long, b long")


def groups_of(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """The rows of each group as lists by column, from batches sorted by ``keys``."""
    group, current = None, None
    for batch in batches:
        columns = batch.to_pydict()
        names = list(zip(*(columns[k] for k in keys)))
        start = 0
        for end in range(1, len(names) + 1):
            if end < len(names) and names[end] == names[start]:
                continue
            if names[start] != current:
                if group:
                    yield group
                group, current = {c: [] for c in columns}, names[start]
            for c, values in columns.items():
                group[c] += values[start:end]
            start = end
    if group:
        yield group


def find_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id that links lead to, itself included) and ``kept`` (whether
    that is the document itself, or it has no id)."""
    signed = materialize(sign(docs, words))
    full = signed.where("n_shingles > 0 and doc_id is not null")
    # documents with equal sets are alike; one of them stands for all
    sets = materialize(full.groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles")))
    copies = full.select("doc_id", "set_key").join(sets, "set_key").where("doc_id != node").select("doc_id", "node")
    leaders = full.join(sets.select("set_key", F.col("node").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    near = components(find_candidates(leaders))
    near = near.union(near.select("component", "component").distinct())
    nodes = sets.groupBy("node").agg(F.max("n_shingles").alias("n_shingles"))
    links = confirm(docs, materialize(near.join(nodes, "node")), words, percent)
    found = components(links.union(copies)).withColumnRenamed("node", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without all but the first document of each group.  Here rows are
    told apart by id and text, so ids may repeat or be missing; documents with an
    id come first, and of equal rows one stays."""
    row = F.xxhash64("doc_id", "text")
    found = materialize(find_groups(docs.select(row.alias("doc_id"), "text"), words, percent).where("n_shingles > 0")
                        .groupBy(F.col("doc_id").alias("row")).agg(F.min("component_id").alias("component"), F.count("*").alias("times")))
    linked = found.where("row != component").select("row", "component")
    linked = linked.union(linked.select("component", "component").distinct())
    ids = docs.select(row.alias("row"), F.col("doc_id").isNull().alias("no_id"), "doc_id")
    members = materialize(ids.join(tables.sized_broadcast(linked), "row"))
    firsts = members.groupBy("component").agg(F.min(F.struct("no_id", "doc_id", "row")).alias("first"))
    dropped = materialize(members.join(tables.sized_broadcast(firsts), "component").where("row != first.row").select("row").distinct())
    kept = docs.join(tables.sized_broadcast(dropped), row == dropped["row"], "left_anti")
    again = found.where("times > 1").select("row")
    if again.isEmpty():
        return kept
    again = tables.sized_broadcast(again)
    return (kept.join(again, row == again["row"], "left_anti")
            .union(kept.join(again, row == again["row"], "left_semi").dropDuplicates(["doc_id", "text"])))


def label_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document in ``documents``, by shingles of four words."""
    return find_groups(tables.read(spark, folder, "documents"), words=4)
