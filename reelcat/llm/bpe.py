"""Byte-level BPE encoding and decoding.

Texts are cut into pieces without a regular expression.  Every code point has a
class (letter, number, blank, other white space, apostrophe of a contraction,
anything else), every class is a function from the state of the splitter before
a character to the state after it, and composing functions is associative.  So
the states at all characters of a block of texts come from a scan over arrays:
blocks of columns side by side, then the blocks' own functions in order.

Pieces are then merged by the vocabulary's ranks, once per distinct piece and
task, and the token lengths give the offsets by which the ids are decoded.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
NULL and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import os
import struct
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from reelcat.llm import tables

# Classes of characters.  QUOTE1 and QUOTE2 are apostrophes that one or two
# letters follow which may end a contraction; BREAK stands between two texts.
OTHER, LETTER, NUMBER, BLANK, SPACE, QUOTE1, QUOTE2, BREAK = range(8)
# States after a character: in a run of letters, numbers or others, after a
# blank or other white space, at a contraction's last letter but one, but two,
# or at the end of a contraction or text.
IN_OTHER, IN_LETTERS, IN_NUMBERS, AFTER_BLANK, AFTER_SPACE, ONE_LEFT, TWO_LEFT, DONE = range(8)

WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
               "\u200a\u2028\u2029\u202f\u205f\u3000")

#: Texts are split in blocks of about so many characters.
BLOCK_CHARS = 1_000_000
#: Distinct pieces whose tokens a task keeps at a time.
CACHED_PIECES = 150_000


@functools.cache
def classes() -> np.ndarray:
    """The class of every code point, by Unicode category."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[[ord(c) for c in WHITE_SPACE]] = SPACE
    table[ord(" ")] = BLANK
    return table


def step(state: int, kind: int) -> int:
    """The splitter's state after a character of class ``kind``."""
    if kind == BREAK:
        return DONE
    if state == TWO_LEFT:
        return ONE_LEFT
    if state == ONE_LEFT:
        return DONE
    if kind in (QUOTE1, QUOTE2):  # a contraction only where a piece begins
        return IN_OTHER if state in (IN_OTHER, AFTER_BLANK) else (ONE_LEFT, TWO_LEFT)[kind == QUOTE2]
    return {OTHER: IN_OTHER, LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, BLANK: AFTER_BLANK, SPACE: AFTER_SPACE}[kind]


@functools.cache
def transitions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that the classes' functions compose to: the number of each
    class's function, the table of compositions, and each function's values."""
    found = list(dict.fromkeys(tuple(step(s, kind) for s in range(8)) for kind in range(8)))
    basic = list(found)
    for f in found:  # grows while it is read
        found += [h for g in basic if (h := tuple(g[s] for s in f)) not in found]
    number = {f: n for n, f in enumerate(found)}
    then = np.array([[number[tuple(g[s] for s in f)] for g in found] for f in found], np.uint16)
    own = np.array([number[tuple(step(s, kind) for s in range(8))] for kind in range(8)], np.uint16)
    return own, then, np.array(found, np.uint8)


def states(kinds: np.ndarray, width: int = 256) -> np.ndarray:
    """The state after each character, starting from DONE: an inclusive scan of
    the characters' transition functions."""
    own, then, values = transitions()
    rows = -(-len(kinds) // width)
    scan = np.full((width, rows), own[BREAK], np.uint16)
    scan.T.flat[: len(kinds)] = own[kinds]
    for k in range(1, width):
        scan[k] = then[scan[k - 1], scan[k]]
    before = np.empty(rows, np.uint8)
    state = DONE
    for row, whole in enumerate(scan[-1].tolist()):
        before[row] = state
        state = values[whole, state]
    return values[scan, before].T.reshape(-1)[: len(kinds)]


def piece_starts(text: str, breaks: np.ndarray) -> np.ndarray:
    """Where the pieces of a block of texts begin.  ``breaks`` are the places of
    the characters between the texts; each is a piece of its own."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = classes()[points]
    quotes = np.flatnonzero(points == ord("'"))
    if len(quotes):
        ahead = np.zeros(len(points) + 2, np.uint32)
        ahead[: len(points)] = points
        ahead[breaks] = 0
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        kinds[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE1
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        kinds[quotes[np.logical_or.reduce(pairs)]] = QUOTE2
    kinds[breaks] = BREAK
    after = states(kinds)
    before = np.concatenate(([DONE], after[:-1])).astype(np.uint8)
    white = (kinds == BLANK) | (kinds == SPACE)
    was_white = (before == AFTER_BLANK) | (before == AFTER_SPACE)
    # a run of white space leaves its last character to what follows, if anything does
    last = white & ~np.concatenate((white[1:], [True])) & ~np.concatenate((kinds[1:] == BREAK, [True]))
    inside = (before == after) & ~white & (after < AFTER_BLANK)  # the same run goes on
    joined = (before == AFTER_BLANK) & ~white & (kinds != BREAK)  # a blank belongs to what follows
    ending = (before == ONE_LEFT) | (before == TWO_LEFT)
    return np.flatnonzero(np.where(white, ~was_white | last, ~(inside | joined | ending)) | (kinds == BREAK))


class Vocabulary(dict):
    """Tokens' ranks, and a cache from pieces to their packed token ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        tokens = sorted(ranks, key=ranks.__getitem__)
        self.sizes = np.zeros(max(ranks.values(), default=-1) + 1, np.int64)
        self.sizes[[ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a file of lines with a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __missing__(self, piece: str) -> bytes:
        ids = self.merge(piece.encode("utf-8", "surrogatepass"))
        if len(self) >= CACHED_PIECES:
            tables.forget_oldest(self)
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of the lowest rank, the leftmost first, until no
        two neighbours are a token."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        ends, starts = list(range(1, n + 1)), list(range(-1, n))  # of the part that begins, or after the one that ends, here
        heap = [(rank, i, i + 1, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, j, k = heapq.heappop(heap)
            if ends[i] != j or j >= n or ends[j] != k:
                continue  # one of the two has been joined to another
            ends[i], ends[j], starts[k] = k, -1, i
            if k < n and (rank := ranks.get(piece[i:ends[k]])) is not None:
                heapq.heappush(heap, (rank, i, k, ends[k]))
            if i and (rank := ranks.get(piece[starts[i]:k])) is not None:
                heapq.heappush(heap, (rank, starts[i], i, k))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i:ends[i]]])
            i = ends[i]
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian 32-bit integers."""
        block = "\n".join([*texts, ""])
        breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(block, breaks)
        bounds = np.searchsorted(starts, breaks).tolist()
        at = starts.tolist()
        out, first = [], 0
        for bound in bounds:  # the piece there is the break behind the text
            pieces = [block[a:b] for a, b in zip(at[first:bound], at[first + 1:bound + 1])]
            out.append(b"".join(map(self.__getitem__, pieces)))
            first = bound + 1
        return out

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of token ids, and where each token ends in them."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        place = np.repeat(self.starts[ids] - (ends - sizes), sizes)
        place += np.arange(len(place))
        return self.bytes[place].tobytes(), ends


@functools.cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary.load(path)


def blocks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about BLOCK_CHARS characters in all."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                     ("decoded_sha256", pa.string()), ("ids", pa.binary())])


def encode_documents(docs: DataFrame, vocabulary_file: str, with_ids: bool = True) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id``, ``n_tokens``, digests of the ids and of the decoded
    bytes, and with ``with_ids`` the ids themselves as little-endian 32-bit
    integers.  The vocabulary file is sent to every executor once."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(vocabulary_file)
    name = os.path.basename(vocabulary_file)
    schema = ENCODED if with_ids else ENCODED.remove(ENCODED.get_field_index("ids"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(SparkFiles.get(name))
        for batch in tables.slices(batches):
            packed, decoded = [], []
            for block in blocks(tables.texts(batch)):
                rows = words.encode(block)
                packed += rows
                whole, ends = words.decode(np.frombuffer(b"".join(rows), "<u4"))
                ends = np.concatenate(([0], ends))[np.cumsum([0, *(len(r) // 4 for r in rows)])]
                decoded += [hashlib.sha256(memoryview(whole)[a:b]).hexdigest() for a, b in zip(ends, ends[1:])]
            yield tables.with_columns(batch, ["doc_id"], schema, n_tokens=[len(p) // 4 for p in packed],
                                      ids_sha256=[hashlib.sha256(p).hexdigest() for p in packed],
                                      decoded_sha256=decoded, **({"ids": packed} if with_ids else {}))

    return docs.select("doc_id", "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids binary" * with_ids)


def default_vocabulary() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def tokenize_documents(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document in ``documents``."""
    return encode_documents(tables.read(spark, folder, "documents"), vocabulary_file or default_vocabulary(), with_ids=False)
