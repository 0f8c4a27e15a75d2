"""Language identification by compression: the language whose zstandard dictionary shortens a text most.

Each language gets a raw-content dictionary: its commonest words. A text is cut into blocks, each block is
compressed with every dictionary, and the language with the smallest sum wins. The margin to the runner-up, as a
share of its sum, tells how sure the choice is.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractflow.llm.frames import each_batch, word_counts

#: What a text without letters is said to be written in.
UNDETERMINED = "und"
BLOCK = 8192
#: Letters and the marks that belong to them make up words; numbers of any kind don't.
_BETWEEN = regex.compile(r"[^\p{L}\p{M}]+")


def letters(text: str | None) -> bytes:
    """The words of a text in lower case, with one space between them; nothing if it has no letter."""
    words = _BETWEEN.sub(" ", (text or "").lower()).strip()
    return words.encode() if any(map(str.isalpha, words)) else b""


def dictionaries(docs: DataFrame, size: int = 8192) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes for each value of ``lang``, in falling order of their rows.

    It holds the commonest words of all texts of the language; the commonest come last, where they are cheapest to refer
    to. Rows without a doc_id, text or language teach nothing.
    """
    known = docs.where("lang is not null and doc_id is not null")
    found: dict[str, list[str]] = {row.lang: [] for row in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    common = word_counts(known, "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= size // 2)
    for row in common.orderBy("lang", F.desc("place")).select("lang", "word").collect():
        found[row.lang].append(row.word)
    return {lang: " ".join(x).encode()[-size:] for lang, x in found.items() if x}


def identifier(content: dict[str, bytes]) -> Callable[[str | None], tuple[str, float]]:
    """A function that gives the language of a text and its margin from 0 to 1. Ties go to the language named first."""
    coders = []
    for place, (lang, raw) in enumerate(content.items()):
        settings = zstandard.ZstdCompressionParameters.from_level(5, source_size=BLOCK, dict_size=len(raw), min_match=3, write_content_size=0)
        trained = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        trained.precompute_compress(compression_params=settings)
        coders.append((place, lang, zstandard.ZstdCompressor(dict_data=trained, compression_params=settings).compress))

    def identify(text: str | None) -> tuple[str, float]:
        words = letters(text)
        if not words or not coders:
            return UNDETERMINED, 0.0
        blocks = [words[i : i + BLOCK] for i in range(0, len(words), BLOCK)]
        sizes = sorted((sum(map(len, map(encode, blocks))), place, lang) for place, lang, encode in coders)
        return sizes[0][2], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    return identify


def languages(docs: DataFrame, content: dict[str, bytes]) -> DataFrame:
    """(doc_id, lang_pred, score) of every row: the language of the whole text and its margin.

    A text that is null or has no letter is ``und`` with score 0.
    """

    def identified(batch: pa.RecordBatch) -> pa.RecordBatch:
        identify = identifier(content)
        found = [identify(x) for x in batch.column("text").to_pylist()]
        return pa.record_batch([batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    return each_batch(rows, identified, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def identified_only(docs: DataFrame, content: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """The rows of ``docs`` whose language is clear: those with letters and a margin of ``margin`` or more."""

    def clear(batch: pa.RecordBatch) -> pa.RecordBatch:
        identify = identifier(content)
        found = [identify(x) for x in batch.column("text").to_pylist()]
        return batch.filter(pa.array([lang != UNDETERMINED and score >= margin for lang, score in found], pa.bool_()))

    return each_batch(docs, clear, docs.schema)
