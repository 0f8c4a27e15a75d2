"""Filter interaction audit: what each of several filters removes, in every order in which they can be applied.

A document is known by the set of filters that it fails. In any order it is removed by the first of them, so all orders
that start alike remove it in the same step. Orders that start alike are neighbours in lexicographic order: the Lehmer
code of the start gives the rank of the first, and a factorial their number. Each set of failures is therefore added at
the start of a few intervals of ranks and subtracted at their ends, and sums along the ranks give every order's totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractflow.llm.frames import each_batch

#: A: too few words. B: too few different words. C: too many capitals. D: has symbols. E: a copy of another document.
FILTERS = "ABCDE"
MEASURES = ["documents", "good", "toxic"]
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_LATER = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#$%&*|"


def own_failures(text: bytes) -> int:
    """Bits of the filters A to D that a text fails; A is bit 0."""
    words = text.split()
    tests = (
        len(words) < 200,
        100 * len(set(words)) < 50 * len(words),
        100 * (len(text) - len(text.translate(None, _CAPITALS))) > 3 * len(text.translate(None, _LATER)),
        len(text.translate(None, _SYMBOLS)) < len(text),
    )
    return sum(failed << place for place, failed in enumerate(tests))


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): how many documents of each ``lang`` fail the same filters.

    ``failed`` has a bit for each filter, A first. ``labels`` has doc_id, quality and toxic; ``good`` and ``toxic`` count the
    documents labelled 1. A null text is empty and a null language is "". Of documents with the same text, the one with
    the smallest doc_id passes filter E; null counts as the largest, and of rows that repeat a doc_id one passes.

    Texts are reduced to digests where they lie. Copies are counted before the shuffle, so that a text which a third of
    all documents share costs a few rows.
    """

    def tested(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]
        digests = pa.array([blake2b(x, digest_size=16).digest() for x in texts], pa.binary())
        return pa.record_batch([batch.column("doc_id"), batch.column("part"), pa.array(map(own_failures, texts), pa.int32()), digests], ["doc_id", "part", "failed", "digest"])

    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    found = each_batch(rows, tested, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, part string, failed int, digest binary")
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    alike = ["digest", "failed", "part", "good", "toxic"]
    copies = found.join(known, "doc_id", "left").groupBy(*alike).agg(F.count("*").alias("documents"), F.min("doc_id").alias("least"))
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("least"), "part", "good", "toxic")
    first = (F.row_number().over(order) == 1).cast("long")
    kinds = copies.withColumn("first", first).select("*", F.inline(F.array(
        F.struct(F.lit(0).alias("copy"), F.col("first").alias("n")),
        F.struct(F.lit(1).alias("copy"), (F.col("documents") - F.col("first")).alias("n")),
    )))
    failed = (F.col("failed") + F.col("copy") * (1 << FILTERS.index("E"))).alias("failed")
    sums = [F.sum(F.when(test, F.col("n")).otherwise(0)).alias(name) for name, test in zip(MEASURES, (F.lit(True), F.col("good"), F.col("toxic")))]
    return kinds.where("n > 0").groupBy("part", failed).agg(*sums)


def intervals(failed: int, left: list[int], step: int = 0, rank: int = 0) -> Iterator[tuple[int, int, int]]:
    """(step, first rank, rank after the last) of the orders that remove documents which fail the filters ``failed``.

    ``left`` are the filters still to be applied after those that such documents pass; ``rank`` is that of the first order
    which starts so.
    """
    for digit, name in enumerate(left):
        width = factorial(len(left) - 1)
        start = rank + digit * width
        if failed >> name & 1:
            yield step, start, start + width
        else:
            yield from intervals(failed, left[:digit] + left[digit + 1 :], step + 1, start)


def audit(counts: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """One row for each order of the filters and each step: see ``interactions``. ``counts`` has failed and the measures."""
    size, total = len(filters), factorial(len(filters))
    masks, numbers = counts["failed"].to_numpy(), counts[MEASURES].to_numpy(np.int64)
    edges = np.zeros((size, total + 1, len(MEASURES)), np.int64)
    for failed, row in zip(masks.tolist(), numbers):
        for step, start, end in intervals(failed, list(range(size))):
            edges[step, start] += row
            edges[step, end] -= row
    removed = edges.cumsum(axis=1)[:, :-1].transpose(1, 0, 2)  # rank, step, measure
    orders = np.array(list(permutations(range(size))))
    failing = np.array([numbers[masks >> i & 1 == 1, 0].sum() for i in range(size)])
    alone = np.array([numbers[masks == 1 << i, 0].sum() for i in range(size)])
    shares = np.bincount(orders.ravel(), removed[..., 0].ravel(), size).astype(np.int64)
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[i] for i in order) for order in orders], size),
        "step": np.tile(np.arange(1, size + 1, dtype=np.int32), total),
        "kept": (numbers[:, 0].sum() - removed[..., 0].cumsum(axis=1)).ravel(),
        "removed": removed[..., 0].ravel(),
        "redundant": (failing[orders] - removed[..., 0]).ravel(),
        "unique_fails": alone[orders].ravel(),
        "good_lost": removed[..., 1].ravel(),
        "toxic_lost": removed[..., 2].ravel(),
        "shapley": shares[orders].ravel(),
    })


def interactions(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes in every order, for each part of the corpus, from the counts that ``failures`` gives.

    One row for each part, order and step: documents kept after the step, removed in it, redundant (they fail its filter but
    were removed before), unique_fails (they fail no other filter), good and toxic ones removed, and shapley, what its filter
    removes over all orders together. A part has at most one row of counts for each set of filters.
    """
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def audited(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = audit(rows, filters)
        found.insert(0, "part", key[0])
        return found

    schema = "part string, filter_order string, step int, " + ", ".join(f"{x} long" for x in columns)
    return counts.groupBy("part").applyInPandas(audited, schema)
