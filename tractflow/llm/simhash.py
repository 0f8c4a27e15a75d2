"""Near-duplicate documents by SimHash: fingerprints, a binary trie self-join, and groups of linked documents.

Two fingerprints are linked when they differ in at most ``distance`` bits. Fingerprints that close agree on
one of ``distance + 1`` bit blocks, so only those that share a block meet, in a task that joins their binary
trie with itself. A block shared by too many is divided again by the same rule, so no task grows with the
data and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tractflow.llm.components import components
from tractflow.llm.frames import each_batch, stored, texts

#: Most fingerprints that one trie holds.
TRIE_SIZE = 1024


def fingerprint(text: bytes, width: int = 3, seed: int = 42) -> int:
    """SimHash of word shingles: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lower-cased and words end at ASCII white space. A text shorter than a shingle is one
    shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row of ``docs``; a null text has no words."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(x, width, seed) for x in texts(batch, "text")], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found)], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(hashed, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def trie_pairs(codes: np.ndarray, starts: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of codes in the same group that differ in at most ``distance`` bits.

    ``codes`` are unsigned, distinct and sorted within each group; ``starts`` bounds the groups. A trie node
    is a range of codes with a common prefix. All pairs of nodes of one depth are walked together: each pair
    carries the bits in which its prefixes differ and is dropped once they exceed ``distance``.
    """
    left = right = np.stack([starts[:-1], starts[1:]])
    differing = np.zeros(left.shape[1], np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for bit in range(63, -1, -1):
        zeros = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1) == 0)])
        parts = []
        for node in (left, right):
            middle = node[0] + zeros[node[1]] - zeros[node[0]]
            parts.append((np.stack([node[0], middle]), np.stack([middle, node[1]])))
        itself = left[0] == right[0]
        nexts = [(parts[0][i][:, keep], parts[1][j][:, keep], differing[keep] + (i != j)) for i, j, keep in ((0, 0, slice(None)), (1, 1, slice(None)), (0, 1, slice(None)), (1, 0, ~itself))]
        left, right = (np.concatenate([x[k] for x in nexts], axis=1) for k in (0, 1))
        differing = np.concatenate([x[2] for x in nexts])
        sizes = left[1] - left[0], right[1] - right[0]
        alive = (sizes[0] > 0) & (sizes[1] > 0) & (differing <= distance) & ((left[0] != right[0]) | (sizes[0] > 1))
        leaves = alive & (sizes[0] == 1) & (sizes[1] == 1)
        a, b = left[0, leaves], right[0, leaves]
        near = np.bitwise_count(codes[a] ^ codes[b]) <= distance
        found.append((a[near], b[near]))
        alive &= ~leaves
        left, right, differing = left[:, alive], right[:, alive], differing[alive]
        if not len(differing):
            break
    return tuple(np.concatenate([x[k] for x in found]) for k in (0, 1))


def _join_tries(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            groups = [np.sort(np.asarray(x, np.int64).view(np.uint64)) for x in batch["codes"][first : first + 256]]
            codes = np.concatenate(groups)
            a, b = trie_pairs(codes, np.cumsum([0, *map(len, groups)]), distance)
            yield pd.DataFrame({"a": codes[a].view(np.int64), "b": codes[b].view(np.int64)})


def divide(varying: int, blocks: int) -> list[int]:
    """Masks of all bits that do not vary, with one of ``blocks`` even parts of those that do."""
    bits = [bit for bit in range(64) if varying >> bit & 1]
    parts = [bits[len(bits) * i // blocks : len(bits) * (i + 1) // blocks] for i in range(blocks)]
    masks = [(1 << 64) - 1 - varying + sum(1 << bit for bit in part) for part in parts]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _divide_cells(batches: Iterator[pd.DataFrame], blocks: int) -> Iterator[pd.DataFrame]:
    for cells in batches:
        cells["finer"] = [divide(int(x) % (1 << 64), blocks) for x in cells["varying"]]
        yield cells[["mask", "value", "finer"]]


def links(codes: DataFrame, distance: int = 2, trie_size: int = TRIE_SIZE) -> DataFrame:
    """Pairs (a, b) of the distinct 64-bit numbers in column ``fingerprint`` that differ in 1 to ``distance`` bits.

    ``trie_size`` must be 2 ** distance at least. A pair may come more than once. An empty table has no pairs.
    """
    blocks, found = distance + 1, []
    cells = codes.select("fingerprint", F.explode(F.array(*map(F.lit, divide((1 << 64) - 1, blocks)))).alias("mask"))
    while True:
        cells = cells.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))
        varying = F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("varying")
        sizes = stored(cells.groupBy("mask", "value").agg(F.count("*").alias("size"), varying).where("size > 1"), "simhash_cells")
        small = cells.join(sizes.where(F.col("size") <= trie_size), ["mask", "value"])
        gathered = small.groupBy("mask", "value").agg(F.collect_list("fingerprint").alias("codes")).select("codes")
        found.append(gathered.mapInPandas(partial(_join_tries, distance=distance), "a long, b long"))
        large = sizes.where(F.col("size") > trie_size)
        if large.isEmpty():
            return reduce(DataFrame.union, found)
        finer = large.mapInPandas(partial(_divide_cells, blocks=blocks), "mask long, value long, finer array<long>")
        cells = stored(cells.join(finer, ["mask", "value"]).select("fingerprint", F.explode("finer").alias("mask")).distinct(), "simhash_cells")


def _groups(docs: DataFrame, width: int, distance: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, fingerprint) of every row, and (fingerprint, its smallest doc_id as first_id, label of its component)."""
    rows = stored(fingerprints(docs, width, seed), "simhash_fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash_distinct")
    labels = components(links(distinct.select("fingerprint"), distance))
    labelled = distinct.join(labels, distinct["fingerprint"] == labels["node"], "left")
    return rows, labelled.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("label"))


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: documents linked directly or through others share a component.

    ``component_id`` is the smallest doc_id of the component. Rows without a doc_id are linked too, but name no
    component: it is null if none of its rows has a doc_id. Repeated rows come out as often as they went in.
    """
    rows, labelled = _groups(docs, width, distance, seed)
    named = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return rows.join(labelled.join(named, "label").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, width: int = 3, distance: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` with exactly one row of each near-duplicate component: the one with the smallest doc_id.

    Among different texts with that doc_id the smallest fingerprint decides. Rows without a doc_id come last.
    """
    rows, labelled = _groups(docs, width, distance, seed)
    first = F.min(F.struct(F.col("first_id").isNull().alias("unnamed"), F.col("first_id").alias("doc_id"), "fingerprint"))
    chosen = stored(labelled.groupBy("label").agg(first.alias("first")).select("first.doc_id", "first.fingerprint"), "simhash_chosen")
    single = stored(rows.where("doc_id is not null").groupBy("doc_id").count().where("count = 1").select("doc_id"), "simhash_single")
    kept = docs.join(chosen.join(single, "doc_id", "left_semi").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
    shared = stored(chosen.join(single, "doc_id", "left_anti"), "simhash_shared")
    if shared.isEmpty():
        return kept
    # A doc_id does not tell these rows apart, so their fingerprints are needed beside the text.
    name = "_".join([*docs.columns, "fingerprint"])

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([fingerprint(x, width, seed) for x in texts(batch, "text")], np.uint64).view(np.int64)
        return batch.append_column(name, pa.array(found))

    alike = docs.where("doc_id is null").unionByName(docs.join(shared.select("doc_id"), "doc_id", "left_semi").select(docs.columns))
    alike = each_batch(alike, hashed, StructType([*docs.schema, StructField(name, LongType())])).dropDuplicates(["doc_id", name])
    same = alike["doc_id"].eqNullSafe(shared["doc_id"]) & (alike[name] == shared["fingerprint"])
    return kept.unionByName(alike.join(shared, same, "left_semi").select(docs.columns))
