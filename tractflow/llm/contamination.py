"""Benchmark decontamination: find and remove passages of test items in training documents.

Test items are cut into windows of ``width`` consecutive words. Every task gets the set of their hashes, as one sorted
array, and the items' words. The windows of a document are looked up by hash, and each hit is compared word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.frames import each_batch, shared, stored, texts, with_column

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_LOWER = bytes(c if _WORD.match(bytes([c])) else 32 for c in range(256)).lower()


def words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and all characters beyond ASCII, with A-Z in lower case."""
    return text.translate(_LOWER).split()


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each ``length`` neighbouring words, from the words' own hashes."""
    found = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for place in range(length if len(found) else 0):
        found = (found ^ codes[place : place + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found


def _codes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, found), np.uint64, len(found))


class Windows:
    """The windows of test items: for each length, sorted hashes and where the windows start in the items' words.

    A window takes 12 bytes besides the text, so that 32 MB of items fit into about 100 MB.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], width: int):
        self.items = [item for item, _ in items]
        lines, ends, place = [], [], 0
        parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for _, text in items:
            found = words(text)
            if found:
                length = min(width, len(found))
                starts = place + np.cumsum([0, *(len(x) + 1 for x in found[: len(found) - length])])
                parts.setdefault(length, []).append((window_hashes(_codes(found), length), starts.astype(np.uint32)))
            lines.append(b" ".join(found))
            place += len(lines[-1]) + 1
            ends.append(place)
        self.words, self.ends = b"\n".join([*lines, b""]), np.array(ends, np.int64)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length, found in parts.items():
            hashes = np.concatenate([x[0] for x in found])
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], np.concatenate([x[1] for x in found])[order]

    def search(self, text: bytes) -> tuple[int, np.ndarray, set[str | None]]:
        """A text's number of words, which of them lie in a window's occurrence, and the items of those windows."""
        found = words(text)
        codes, hit, items = _codes(found), np.zeros(len(found), bool), set()
        for length, (hashes, starts) in self.windows.items():
            looked_up = window_hashes(codes, length)
            first = np.searchsorted(hashes, looked_up)
            for start in np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == looked_up).tolist():
                window, place = b" ".join(found[start : start + length]), int(first[start])
                same = starts[place : place + int(np.searchsorted(hashes[place:], looked_up[start], "right"))].tolist()
                same = [x for x in same if self.words.startswith(window, x) and self.words[x + len(window)] in b" \n"]
                if same:
                    hit[start : start + length] = True
                    items.update(self.items[i] for i in np.searchsorted(self.ends, same, "right").tolist())
        return len(found), hit, items


def _blocks(benchmark: DataFrame, width: int, block_bytes: int) -> list[Callable[[], Windows]]:
    """The benchmark in blocks of about ``block_bytes`` of text, each read when it is called for."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    count = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // block_bytes)
    part = F.pmod(F.xxhash64("item", "text"), F.lit(count))
    return [lambda i=i: Windows([(x.item, bytes(x.text)) for x in items.where(part == i).collect()], width) for i in range(count)]


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """(doc_id, text, n_words, hit, items) of every row: ``hit`` has a byte for each word, 1 inside a test passage.

    ``items`` are the ids of the test items with occurring windows, as sorted strings. An item shorter than ``width``
    is one window; one without words has none. A null text has no words. Items without an id mark words but are not
    listed. A benchmark of more than ``block_bytes`` is searched for block by block, in one pass each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.lit(b"").alias("hit"), F.array().cast("array<string>").alias("items"))
    blocks = _blocks(benchmark, width, block_bytes)
    for block in blocks:
        windows = shared(docs.sparkSession, block())

        def searched(batch: pa.RecordBatch, windows=windows) -> pa.RecordBatch:
            rows = [windows().search(x) for x in texts(batch, "text")]
            before = zip(batch.column("hit").to_pylist(), batch.column("items").to_pylist())
            both = [((hit | np.frombuffer(h, bool)) if h else hit, (items - {None}) | set(i)) for (_, hit, items), (h, i) in zip(rows, before)]
            batch = with_column(batch, "n_words", pa.array([x[0] for x in rows], pa.int64()))
            batch = with_column(batch, "hit", pa.array([x[0].tobytes() for x in both], pa.binary()))
            return with_column(batch, "items", pa.array([sorted(x[1]) for x in both], pa.list_(pa.string())))

        found = each_batch(found, searched, f"doc_id {kind}, text string, n_words long, hit binary, items array<string>")
        if len(blocks) > 1:
            found = stored(found, "contamination")
    return found


def without_passages(text: bytes, hit: np.ndarray) -> bytes:
    """The text without the stretches of words that are hit, punctuation between them included."""
    spans = [x.span() for x in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    kept, end = [], 0
    for first, after in zip(edges[::2], edges[1::2]):
        kept.append(text[end : spans[first][0]])
        end = spans[after - 1][1]
    return b"".join([*kept, text[end:]])


def _without_spans(docs: DataFrame, blocks: list[Callable[[], Windows]]) -> DataFrame:
    """``docs`` without the passages of any block: all are marked first, since a cut could hide or make others."""
    name = "_".join([*docs.columns, "hit"])
    marked = docs.withColumn(name, F.lit(None).cast("binary"))
    for block in blocks:
        windows = shared(docs.sparkSession, block())

        def searched(batch: pa.RecordBatch, windows=windows) -> pa.RecordBatch:
            hits = [windows().search(x)[1] for x in texts(batch, "text")]
            both = [hit | np.frombuffer(h, bool) if h else hit for hit, h in zip(hits, batch.column(name).to_pylist())]
            return with_column(batch, name, pa.array([x.tobytes() for x in both], pa.binary()))

        marked = each_batch(marked, searched, marked.schema)
        if len(blocks) > 1:
            marked = stored(marked, "contamination")

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        hits = [np.frombuffer(x, bool) for x in batch.column(name).to_pylist()]
        new = [without_passages(x, hit).decode() if hit.any() else None for x, hit in zip(texts(batch, "text"), hits)]
        new = [old if text is None else text for old, text in zip(batch.column("text").to_pylist(), new)]
        keep = [not hit.any() or not hit.all() for hit in hits]
        return with_column(batch, "text", pa.array(new, pa.string())).filter(pa.array(keep, pa.bool_())).drop_columns([name])

    return each_batch(marked, cut, docs.schema)


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10, remove: str = "documents", block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` without test passages: whole documents that hold one are left out, or with ``remove="spans"`` the passages.

    A document that has no other words than the passages is left out in either case. The columns stay as they are.
    """
    if remove not in ("documents", "spans"):
        raise ValueError("remove must be documents or spans")
    blocks = _blocks(benchmark, width, block_bytes)
    if remove == "spans":
        return _without_spans(docs, blocks)
    for block in blocks:
        windows = shared(docs.sparkSession, block())

        def cleaned(batch: pa.RecordBatch, windows=windows) -> pa.RecordBatch:
            return batch.filter(pa.array([not windows().search(x)[1].any() for x in texts(batch, "text")], pa.bool_()))

        docs = each_batch(docs, cleaned, docs.schema)
        if len(blocks) > 1:  # or the workers of all blocks would run at once
            docs = stored(docs, "contamination")
    return docs
