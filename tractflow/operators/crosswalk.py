"""Boundary crosswalks: weighted edges from old areas to new ones, and moving measures along them.

A relationship file lists, for each pair of an old and a new tract that
overlap, the percent of the old tract's population and housing units that
falls in the new one. The crosswalk turns these into weights, and the
reapportion operators move counts (or, as the study does, any measure) along
the edges with an equi-join and a grouped sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractflow.functions.columns import in_list, strict_sum
from tractflow.functions.constants import STUDY_COUNTIES

POP_WEIGHT = "pop_multiplier_2000b_to_2010b"
UNITS_WEIGHT = "units_multiplier_2000b_to_2010b"


def build_crosswalk(
    links: DataFrame,
    counties: Sequence[str] = STUDY_COUNTIES,
    src: str = "geoid2000",
    dst: str = "geoid2010",
    pct_cols: dict[str, str] | None = None,
) -> DataFrame:
    """Crosswalk rows with weights in [0, 1] and zero-weight audit flags.

    One row per relationship row of a study county (repeated links are kept).
    For each weight, ``<flag>`` is true when the weights of all rows of the
    same source area sum to 0. The flags are reported, never acted on.
    """
    pct_cols = pct_cols or {POP_WEIGHT: "pop2000_calc_pct", UNITS_WEIGHT: "units2000_calc_pct"}
    flags = {POP_WEIGHT: "pop_mult_missing", UNITS_WEIGHT: "units_mult_missing"}
    per_src = Window.partitionBy(src)
    xw = links.where(in_list("countyfips2000", counties)).select(
        src, dst, *[(F.col(pct) / 100.0).alias(w) for w, pct in pct_cols.items()]
    )
    return xw.select(
        src,
        dst,
        *pct_cols.keys(),
        *[
            F.coalesce(F.sum(w).over(per_src) == 0, F.lit(False)).alias(flags.get(w, f"{w}_missing"))
            for w in pct_cols
        ],
    )


def reapportion(
    measures: DataFrame,
    crosswalk: DataFrame,
    weight: str = POP_WEIGHT,
    src_key: str = "geoid",
    keys: Sequence[str] = ("descriptor",),
    value: str = "total",
    src: str = "geoid2000",
    dst: str = "geoid2010",
    unmatched: str = "keep",
) -> DataFrame:
    """Move measures to new areas: ``out(dst) = sum over edges of value x weight``.

    The sum is NULL when any term is NULL. Source areas missing from the
    crosswalk go to a NULL target (``unmatched="keep"``, the study's rule)
    or are dropped (``unmatched="drop"``).
    """
    xw = crosswalk.select(F.col(src).alias("_src"), F.col(dst).alias(dst), F.col(weight).alias("_w"))
    how = "left" if unmatched == "keep" else "inner"
    joined = measures.join(xw, measures[src_key] == xw["_src"], how)
    return joined.groupBy(dst, *keys).agg(strict_sum(F.col(value) * F.col("_w")).alias(value))


def reapportion_counts(
    counts: DataFrame,
    crosswalk: DataFrame,
    cols: Sequence[str],
    weight: str = UNITS_WEIGHT,
    src_key: str = "geoid",
    keys: Sequence[str] = (),
    src: str = "geoid2000",
    dst: str = "geoid2010",
    rounding: str | None = "half_even",
) -> DataFrame:
    """Move counts by housing weight, rounding each piece half to even before summing.

    A NULL piece counts 0, so totals are not conserved (``rounding=None``
    keeps the unrounded pieces). Unlinked sources go to a NULL target.
    """
    xw = crosswalk.select(F.col(src).alias("_src"), F.col(dst).alias(dst), F.col(weight).alias("_w"))
    joined = counts.join(xw, counts[src_key] == xw["_src"], "left")

    def piece(c: str):
        raw = F.col(c) * F.col("_w")
        return F.coalesce(F.bround(raw, 0) if rounding == "half_even" else raw, F.lit(0.0))

    return joined.groupBy(dst, *keys).agg(*[F.sum(piece(c)).alias(c) for c in cols])


def apportion_whole(
    counts: DataFrame,
    links: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    src_key: str = "geoid",
    src: str = "geoid2000",
    dst: str = "geoid2010",
    weight: str = "units2000_calc_pct",
) -> DataFrame:
    """Move whole counts to new areas so that none is lost: (dst, keys, value) sums to the same total for every key.

    ``counts`` has one row per source area and ``keys``. Each target first gets its share of the source's count, rounded
    down; shares are the links' weights over their sum. What is left over goes one by one to the largest remainders,
    those equal to six decimals in the order of their ids. Sources without links or weight go to a NULL target. Targets
    appear if a link reaches them, even one without weight.

    A window holds the targets of one source area, a handful of rows.
    """
    shares = links.groupBy(F.col(src).alias("_src"), F.col(dst).alias(dst)).agg(F.coalesce(F.sum(weight), F.lit(0.0)).alias("_w"))
    source = Window.partitionBy("_src")
    shares = shares.withColumn("_total", F.sum("_w").over(source))
    # A source whose links carry no weight keeps a NULL target of its own, which takes everything.
    nowhere = shares.where("_total = 0").select("_src").distinct().select(
        "_src", F.lit(None).cast("string").alias(dst), F.lit(1.0).alias("_w"), F.lit(1.0).alias("_total"))
    joined = counts.join(shares.unionByName(nowhere), counts[src_key] == F.col("_src"), "left")
    exact = F.col(value) * F.when(F.col("_src").isNull(), 1.0).otherwise(F.coalesce(F.try_divide("_w", "_total"), F.lit(0.0)))
    pieces = joined.withColumn("_exact", exact).withColumn("_whole", F.floor(F.round("_exact", 6)))
    each = Window.partitionBy(src_key, *keys)
    rank = F.row_number().over(each.orderBy(F.desc(F.round(F.col("_exact") - F.col("_whole"), 6) + 0.0), dst))
    rest = F.col(value) - F.sum("_whole").over(each)
    moved = pieces.withColumns({"_rank": rank, "_rest": rest})
    return moved.groupBy(dst, *keys).agg(F.sum(F.col("_whole") + (F.col("_rank") <= F.col("_rest")).cast("int")).cast("double").alias(value))
