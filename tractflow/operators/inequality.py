"""Inequality measures from binned household income: Gini and income points.

The input has, per area, household counts in ordered income bins, the
household total and the median income. Everything is computed with built-in
array expressions over one row per area, so the work is one aggregate and a
few projections in the JVM. Only the error range resamples in Python, row by row.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.functions.constants import INCOME_BINS, INCOME_MIDPOINTS

# The resampling ships with its helpers, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _running_sum(arr: Column) -> Column:
    """Running sums of an array, added left to right."""
    return F.transform(arr, lambda _, i: F.aggregate(F.slice(arr, 1, i + 1), F.lit(0.0), lambda acc, v: acc + v))


def inequality_from_wide(
    wide: DataFrame,
    keys: Sequence[str],
    counts: Sequence[str],
    households: str,
    median: str,
    midpoints: Sequence[float] = INCOME_MIDPOINTS,
    probs: Sequence[float] = (0.2, 0.8),
    total: str = "median",
    basis: str = "income",
    no_crossing: Sequence[float] | None = None,
) -> DataFrame:
    """Gini coefficient and income points per row of binned counts (one column per bin).

    With ``total="median"`` (the study's rule) total income is households x
    median and the top bin takes whatever income is left after the cumulative
    income of all bins, its own included, floored at 0. ``total="midpoints"``
    gives the standard grouped Gini (income is the sum of midpoint x count).

    Income points cross the cumulative **income** share with
    ``basis="income"`` (the study's rule) or the cumulative household share
    with ``basis="households"``: the point for q is the largest midpoint m_i,
    i > 1, with c_i >= q and c_{i-1} <= q. With no crossing it is the lowest
    midpoint for q < 0.5 and the highest otherwise (or ``no_crossing``).
    All results are NULL when an input is NULL or households or total income is 0.

    The bins are handled as arrays in a few staged projections, so the
    generated code stays small whatever the number of bins.
    """
    if total not in ("median", "midpoints"):
        raise ValueError(f"unknown total rule {total!r}")
    if basis not in ("income", "households"):
        raise ValueError(f"unknown basis {basis!r}")
    keys = list(keys)
    k = len(counts)
    m = F.array(*[F.lit(float(v)) for v in midpoints])
    n = F.array(*[F.col(c) for c in counts])
    complete = F.col(households).isNotNull() & F.col(median).isNotNull()
    for c in counts:
        complete = complete & F.col(c).isNotNull()
    s1 = wide.select(
        *keys, F.col(households).alias("_h"), F.col(median).alias("_med"), complete.alias("_complete"),
        F.zip_with(m, n, lambda a, b: a * b).alias("_inc"), n.alias("_n"),
    )
    s2 = s1.select(*keys, "_h", "_med", "_complete", "_inc", "_n", _running_sum(F.col("_inc")).alias("_cum_inc"),
                   F.transform("_n", lambda x: F.try_divide(x, F.col("_h"))).alias("_p"))
    t = (F.col("_h") * F.col("_med")) if total == "median" else F.col("_cum_inc")[k - 1]
    s3 = s2.select(*keys, "_h", "_complete", "_inc", "_cum_inc", "_p", _running_sum(F.col("_p")).alias("_cum_p"),
                   t.alias("_t"))
    rest = F.col("_t") - F.col("_cum_inc")[k - 1]
    top = F.when(rest < 0, F.lit(0.0)).otherwise(rest) if total == "median" else F.col("_inc")[k - 1]
    y = F.transform("_inc", lambda x, i: F.when(i == k - 1, top).otherwise(x))
    def capped(x):
        r = F.try_divide(x, F.col("_t"))
        return F.when(r > 1, F.lit(1.0)).otherwise(r)

    share = F.transform("_cum_inc", capped) if basis == "income" else F.col("_cum_p")
    s4 = s3.select(*keys, "_h", "_complete", "_t", "_p", "_cum_p", y.alias("_y"), share.alias("_share"))
    score = F.aggregate(
        F.sequence(F.lit(0), F.lit(k - 1)), F.lit(0.0),
        lambda acc, i: acc + F.try_divide(F.col("_y")[i], F.col("_t")) * (F.col("_p")[i] + 2 * (1 - F.col("_cum_p")[i])),
    )
    defined = F.col("_complete") & (F.col("_h") != 0) & (F.col("_t") != 0)
    raw = F.abs(1 - score)
    s5 = s4.select(*keys, "_share", F.when(defined, F.when(raw > 1, F.lit(1.0)).otherwise(raw)).alias("gini"))
    points = []
    for j, q in enumerate(probs):
        crossing = F.array_max(F.transform(
            F.sequence(F.lit(1), F.lit(k - 1)),
            lambda i: F.when((F.col("_share")[i] >= q) & (F.col("_share")[i - 1] <= q), m[i]),
        ))
        fallback = (no_crossing[j] if no_crossing is not None
                    else (midpoints[0] if q < 0.5 else midpoints[-1]))
        points.append(F.when(F.col("gini").isNotNull(), F.coalesce(crossing, F.lit(float(fallback))))
                      .alias(f"perc_{int(round(q * 100))}"))
    return s5.select(*keys, "gini", *points)


def binned_inequality(
    long: DataFrame,
    keys: Sequence[str],
    bins: Sequence[str] = INCOME_BINS,
    households: str = "total_hh",
    median: str = "med_hh_inc",
    **options,
) -> DataFrame:
    """Gini, perc_20 and perc_80 per key from a long measure table.

    ``long`` has columns ``keys + (descriptor, total)``, one row per key and
    descriptor. Areas with any bin, household or median row get a result;
    an absent bin counts as missing.
    """
    wanted = list(bins) + [households, median]
    wide = long.where(F.col("descriptor").isin(wanted)).groupBy(*keys).agg(
        *[F.max(F.when(F.col("descriptor") == d, F.col("total"))).alias(d) for d in wanted]
    )
    return inequality_from_wide(wide, keys, list(bins), households, median, **options)


def replace_bins_with_inequality(
    long: DataFrame,
    keys: Sequence[str],
    bins: Sequence[str] = INCOME_BINS,
    **options,
) -> DataFrame:
    """Replace the income-bin rows of a long measure table by gini, perc_20 and perc_80 rows."""
    ineq = binned_inequality(long, keys, bins, **options)
    as_long = ineq.select(
        *keys,
        F.inline(F.array(*[
            F.struct(F.lit(d).alias("descriptor"), F.col(d).alias("total")) for d in ("gini", "perc_20", "perc_80")
        ])),
    )
    rest = long.where(~F.col("descriptor").isin(list(bins) + ["gini", "perc_20", "perc_80"]))
    return rest.unionByName(as_long)


def gini_of_counts(counts: np.ndarray, median: float, midpoints: Sequence[float] = INCOME_MIDPOINTS) -> np.ndarray:
    """The study's Gini coefficient for each row of bin counts, with the sum of a row as its households; NaN if undefined."""
    households = counts.sum(axis=1, keepdims=True)
    total = households * median
    income = counts * np.asarray(midpoints)
    income[:, -1:] = np.maximum(total - income.sum(axis=1, keepdims=True), 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        share = counts / households
        score = (income / total * (share + 2 * (1 - share.cumsum(axis=1)))).sum(axis=1)
    return np.minimum(1.0, np.abs(1 - score))


def gini_error_range(binned: DataFrame, key: str, draws: int = 4000, low: float = 5.0, high: float = 95.0, z: float = 1.645) -> DataFrame:
    """(key, gini, gini_low, gini_high): percentiles of Gini if the bins vary within their margins of error.

    ``binned`` has key, gini, median and the arrays counts and margins. Each count is drawn ``draws`` times from a normal
    distribution around its estimate, independently, with its margin over ``z`` as standard deviation; negative counts
    become 0. The draws are seeded by a hash of the key, so that a run, its order and its partitions change nothing. A range
    is NULL if Gini or a margin is.
    """
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for name, median, counts, margins in zip(rows[key], rows["median"], rows["counts"], rows["margins"]):
                noise = np.random.default_rng(crc32(str(name).encode())).standard_normal((draws, len(counts)))
                sample = gini_of_counts(np.maximum(counts + noise * margins / z, 0.0), median)
                found.append(np.nanpercentile(sample, [low, high]) if not np.isnan(sample).all() else [None, None])
            yield pd.DataFrame({key: rows[key], "gini_low": [x[0] for x in found], "gini_high": [x[1] for x in found]})

    known = F.col("gini").isNotNull() & ~F.exists("margins", lambda x: x.isNull())
    schema = f"{key} string, gini_low double, gini_high double"
    found = binned.where(known).select(key, "median", "counts", "margins").mapInPandas(ranges, schema)
    return binned.select(key, "gini").join(found, key, "left")
