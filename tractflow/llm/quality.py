"""Text quality by logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates.

Words and runs of punctuation are tokens. Each token and each pair of neighbours is hashed to one of ``2 ** BITS``
weights; all pairs of one word twice share a weight, since repetition tells more than the word. A text's score is the logistic function of the sparse dot product of its n-gram shares and the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.llm.frames import each_batch

BITS = 18
_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's hashed n-grams: the square root of each one's share, so that lengths compare.

    Place 0 is the constant term, which an empty text has alone.
    """
    tokens = np.fromiter(map(crc32, _TOKEN.findall((text or "").lower().encode())), np.uint64)
    pairs = tokens[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:]
    pairs[tokens[:-1] == tokens[1:]] = 1
    hashed = (np.concatenate([tokens, pairs]) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)
    places, counts = np.unique(hashed.astype(np.int64), return_counts=True)
    return np.append(places, 0), np.append(np.sqrt(counts / max(1, len(hashed))), 1.0)


def train(rows: Iterable[tuple[int, np.ndarray, np.ndarray]], alpha: float = 2.0, beta: float = 1.0, l1: float = 0.001, l2: float = 0.1) -> np.ndarray:
    """Weights after one FTRL-proximal update for each row (label, places, values)."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for label, places, values in rows:
        places, inverse = np.unique(places, return_inverse=True)
        values = np.bincount(inverse, values)
        old, seen = weights(z[places], n[places]), n[places]
        slope = (1 / (1 + np.exp(-np.clip(old @ values, -35, 35))) - label) * values
        n[places] = seen + slope**2
        z[places] += slope - (np.sqrt(n[places]) - np.sqrt(seen)) / alpha * old
    return weights(z, n)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 10_000, passes: int = 3) -> np.ndarray:
    """Weights learned from at most ``rows`` labelled documents: those with the smallest hashed doc_id.

    ``labels`` has doc_id and label (0 or 1). Rows without either teach nothing. Their n-grams are hashed where the
    documents lie; only the drawn rows' places and values reach the driver, which makes the updates in order.
    """
    drawn = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("long").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [features(x) for x in batch.column("text").to_pylist()]
        places = pa.array([x[0].astype(np.int32).tobytes() for x in found], pa.binary())
        values = pa.array([x[1].astype(np.float32).tobytes() for x in found], pa.binary())
        return pa.record_batch([batch.column("label"), places, values], ["label", "places", "values"])

    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text")
    found = each_batch(texts, hashed, "label long, places binary, values binary").toArrow().to_pylist()
    found.sort(key=lambda x: (crc32(x["places"]), x["label"]))
    return train((x["label"], np.frombuffer(x["places"], np.int32), np.frombuffer(x["values"], np.float32)) for _ in range(passes) for x in found)


def score(text: str | None, weights: np.ndarray) -> float:
    places, values = features(text)
    return float(1 / (1 + np.exp(-np.clip(weights[places] @ values, -35, 35))))


def scores(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score) of every row: the probability of label 1. A null text counts as empty."""

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column("doc_id"), pa.array([score(x, weights) for x in batch.column("text").to_pylist()], pa.float64())], ["doc_id", "score"])

    rows = docs.select("doc_id", "text")
    return each_batch(rows, scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
