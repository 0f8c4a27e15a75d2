"""Pairing each treated area with the untreated area most like it."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distances are taken by a function that ships with its helpers, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 20_000


def standardised(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``rows`` that have all measures, each divided by its sample standard deviation; one without spread becomes 0."""
    complete = rows.dropna(subset=list(measures))
    spread = complete.agg(*[F.stddev_samp(c).alias(c) for c in measures]).first()
    return complete.withColumns({c: F.col(c) / float(spread[c]) if spread[c] else F.lit(0.0) for c in measures})


def nearest_matches(treated: DataFrame, candidates: DataFrame, key: str, measures: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(key, match, distance): for each treated row the candidate at the smallest Euclidean distance, ties by the least key.

    Candidates are dealt into blocks of about ``block_rows``. Each block finds its nearest for every treated row, and the
    nearest of these is kept, so a task holds one block and the treated rows, whatever the number of candidates.
    """
    blocks = max(1, -(-candidates.count() // block_rows))
    columns = [key, *measures]
    held = candidates.select(*columns, F.pmod(F.xxhash64(key), F.lit(blocks)).alias("_block"))
    asked = treated.select(*columns, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("_block"))

    def compared(wanted: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        if wanted.empty or offered.empty:
            return pd.DataFrame({key: pd.Series(dtype=object), "match": pd.Series(dtype=object), "distance": pd.Series(dtype=float)})
        offered = offered.sort_values(key)
        points, best, far = offered[list(measures)].to_numpy(float), [], []
        for point in wanted[list(measures)].to_numpy(float):
            distances = np.sqrt(((points - point) ** 2).sum(axis=1))
            best.append(int(distances.argmin()))
            far.append(distances[best[-1]])
        return pd.DataFrame({key: wanted[key].to_numpy(), "match": offered[key].to_numpy()[best], "distance": far})

    found = asked.groupBy("_block").cogroup(held.groupBy("_block")).applyInPandas(compared, f"{key} string, match string, distance double")
    return found.groupBy(key).agg(F.min(F.struct("distance", "match")).alias("_m")).select(key, "_m.match", "_m.distance")
