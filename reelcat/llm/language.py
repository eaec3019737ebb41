"""Language identification by compression.

Each language has a raw-content zstandard dictionary made of labelled texts.  A
text is compressed once with every dictionary, in parts short enough for the
dictionary to matter throughout, and belongs to the language that makes it
smallest.  Only lower-cased words count: capitals, digits and marks say little
about the language but cost bytes.  The margin to the next language, as a share
of its size, is the score; a narrow margin rejects the text.

NULL texts and texts without a letter are ``und`` (undetermined) with score 0.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcat.llm import tables

UNDETERMINED = "und"
#: Labelled texts that a dictionary is made of, and its most bytes.
DOCS_PER_LANGUAGE, DICTIONARY_BYTES = 400, 400_000
#: A text is compressed in parts of so many bytes.
PART_BYTES = 16_384
#: What can't be made smaller is stored as it is, whatever the dictionary.  Up to
#: this length a text without a clear margin is therefore tried written three times.
SHORT_BYTES = 500
#: A margin below this rejects a text.
LEAST_MARGIN = 0.001

NOT_LETTERS = re.compile(r"[\W\d_]+")


def words_of(text: str) -> bytes:
    """The lower-cased words of a text, one blank between them."""
    return NOT_LETTERS.sub(" ", text.lower()).encode()


def fit(labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> dict[str, bytes]:
    """Dictionaries by language from (doc_id, text, lang) rows.

    Made from a bounded sample: the ``docs_per_language`` texts of each
    language that a hash of their id puts first, up to DICTIONARY_BYTES.  Of
    texts that share an id and language the first in order stands for all."""
    named = labelled.where("lang is not null and doc_id is not null and text is not null")
    # only ids whose hash lies well within reach of the first places are put in order
    sizes = named.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("ids"))  # one row a language
    place = F.xxhash64("doc_id")
    near = (named.join(F.broadcast(sizes), "lang").where(place / 2.0**64 + 0.5 <= 2.0 * docs_per_language / F.col("ids"))
            .select("doc_id", "lang").distinct())
    first = Window.partitionBy("lang").orderBy(place, "doc_id")
    ids = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= docs_per_language).drop("place")
    rows = (named.join(F.broadcast(ids), ["doc_id", "lang"], "left_semi").groupBy("doc_id", "lang")
            .agg(F.min(F.substring("text", 1, DICTIONARY_BYTES)).alias("text")))
    samples: dict[str, list[bytes]] = {}
    for row in rows.orderBy(place, "doc_id").toLocalIterator():
        taken = samples.setdefault(row.lang, [])
        if sum(map(len, taken)) < DICTIONARY_BYTES:
            taken.append(words_of(row.text))
    return {lang: b"\n".join(parts)[:DICTIONARY_BYTES] for lang, parts in sorted(samples.items())}


@functools.lru_cache(maxsize=2)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for lang, content in dictionaries:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=3)
        made.append((lang, zstandard.ZstdCompressor(dict_data=words, write_content_size=False,
                                                    write_checksum=False, write_dict_id=False)))
    return made


def identify_text(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language of a text and the margin by which it won, from 0 to 1."""
    if not text or not dictionaries or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    data = words_of(text)
    found = smallest([data[i:i + PART_BYTES] for i in range(0, len(data), PART_BYTES)], dictionaries)
    if found[1] < LEAST_MARGIN and len(data) <= SHORT_BYTES:
        found = smallest([data * 3], dictionaries)
    return found


def smallest(parts: list[bytes], dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """The language whose dictionary makes the parts smallest, and its margin."""
    sizes = sorted((sum(len(c.compress(p)) for p in parts), lang) for lang, c in compressors(dictionaries))
    return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify(docs: DataFrame, dictionaries: dict[str, bytes], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` (those with a result's name go) with
    ``lang_pred`` and ``score``."""
    keep = [c for c in keep if c not in ("lang_pred", "score")]
    known = tuple(sorted(dictionaries.items()))

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            found = [identify_text(text, known) for text in tables.texts(batch)]
            columns = [batch.column(c) for c in keep] + [pa.array([f[0] for f in found], pa.string()),
                                                         pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "lang_pred", "score"])

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(identified, schema)


def keep_identified(docs: DataFrame, labelled: DataFrame, least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The documents whose language is clear, with all their columns; NULL texts,
    texts without letters and texts with a narrow margin go."""
    known = tuple(sorted(fit(labelled).items()))

    def is_clear(text: str) -> bool:
        lang, margin = identify_text(text, known)
        return lang != UNDETERMINED and margin >= least_margin

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tables.slices(batches):
            yield batch.filter(pa.array(map(is_clear, tables.texts(batch)), pa.bool_()))

    return docs.mapInArrow(clear, docs.schema)


def is_held_out() -> Column:
    """Every third document by the CRC-32 of its id as text; none without id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document in ``documents``, learned from the
    labelled ones that are not held out."""
    docs = tables.read(spark, folder, "documents").withColumn("held_out", is_held_out())
    found = identify(docs, fit(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
    return found.withColumn("rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_MARGIN))
