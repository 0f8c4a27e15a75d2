"""Join helpers for a large, possibly skewed side against a dimension-sized side.

A broadcast join never shuffles the large side, so a key that holds a large
share of its rows costs nothing extra. It is only safe while the small side
is small: its row count is checked before the hint is given. Above the
bound the join is left to the planner as a shuffle join, where adaptive
execution (``spark.sql.adaptive.skewJoin.enabled``) splits oversized
partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: a few tens of bytes per tract key, so well under 100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(side: DataFrame, bound: DataFrame | None = None, max_rows: int = MAX_BROADCAST_ROWS
                         ) -> DataFrame:
    """``side`` with a broadcast hint when ``bound`` (default ``side``) has at most ``max_rows`` rows.

    ``bound`` is a frame with at least as many rows as ``side``, typically
    the scanned table it is derived from, whose row count Parquet answers
    from file footers without reading column data.
    """
    rows = (side if bound is None else bound).count()
    return F.broadcast(side) if rows <= max_rows else side
