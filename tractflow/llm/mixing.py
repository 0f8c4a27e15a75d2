"""Mixing sources to target weights by Poisson replication.

Each source has a target share of the mixture's characters. Its documents are repeated at the rate that gives this
share on average: a document's number of copies is a Poisson variable with that mean, found by inverting the
distribution at a number hashed from the document, so that the same seed gives the same mixture.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest mean of one draw. Higher rates are the sum of several draws, which is a Poisson variable too.
DRAW = 16.0


def poisson_steps(mean: float) -> list[float]:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable until less than 1e-15 is left."""
    terms = int(mean + 12 * math.sqrt(mean) + 20)
    return list(accumulate(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(terms))) if mean else [1.0]


def rates(docs: DataFrame, shares: dict[str, float]) -> dict[str | None, float]:
    """Mean copies of each source's documents; ``None`` stands for all sources that ``shares`` leaves out.

    Those divide what is left of 1 in proportion to their sizes. A source without characters has no rate.
    """
    if min(shares.values(), default=0) < 0 or sum(shares.values()) > 1 + 1e-9:
        raise ValueError("shares must not be negative nor add up to more than 1")
    named = F.when(F.col("source").isin(list(shares)), F.col("source"))
    sizes = dict(map(tuple, docs.groupBy(named.alias("source")).agg(F.sum(F.length("text"))).collect()))
    left = {**shares, None: max(0.0, 1 - sum(shares.values()))}
    total = sum(x or 0 for x in sizes.values())
    return {source: left[source] * total / size for source, size in sizes.items() if size}


def mix(docs: DataFrame, shares: dict[str, float], seed: int = 42) -> DataFrame:
    """Documents repeated so that each source has its share of all characters, in a random order over all partitions.

    The mixture is about as large as ``docs`` and has its columns. Equal rows draw the same number. Rows without a
    source count among those left out of ``shares``; rows of a source that has no text are left out. An empty table
    stays empty.
    """
    found = rates(docs, shares)
    if not found:
        return docs.limit(0)
    source, draws, steps = F.col("doc.source"), F.lit(0), F.array(F.lit(1.0))
    for name, rate in found.items():
        parts = math.ceil(rate / DRAW)
        chosen = source == name if name is not None else F.coalesce(~source.isin(list(shares)), F.lit(True))
        draws = F.when(chosen, parts).otherwise(draws)
        steps = F.when(chosen, F.lit(poisson_steps(rate / max(1, parts)))).otherwise(steps)
    rows = docs.select(F.struct("*").alias("doc")).where(draws > 0).select("doc", F.explode(F.sequence(F.lit(1), draws)).alias("draw"))
    rows = rows.withColumn("hash", F.xxhash64(F.lit(seed), "draw", "doc.doc_id", "doc.text"))
    chance = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53))
    rows = rows.withColumn("chance", chance).withColumn("copies", F.size(F.filter(steps, lambda x: x <= F.col("chance"))))
    copies = rows.where("copies > 0").select("doc", "hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "hash", "copy")
    return copies.select("doc", order.alias("order")).repartition("order").sortWithinPartitions("order").select("doc.*")
