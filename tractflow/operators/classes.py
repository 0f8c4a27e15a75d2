"""Pooled quantile cuts and ordered outcome classes.

Cuts are pooled over every area and year. Exact cuts are found without
gathering a column in one task; they are a handful of numbers, so the
classification is a map-side projection against them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractflow.functions.constants import CLASS_LABELS
from tractflow.sources.writers import run_dir, write_parquet

QUINTILES = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def _ranks(n: int, p: float) -> tuple[int, int, float]:
    pos = (n - 1) * p
    return math.floor(pos), math.ceil(pos), pos


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = QUINTILES
                    ) -> dict[str, list[float] | None]:
    """Exact quantiles of each column (NULLs skipped), interpolated at (n - 1) x prob (R's type 7).

    Rows are counted per distinct value, so ties cost nothing. The counts are sorted over all partitions and written
    once; running sums within each partition and the partitions' totals give every value its ranks. The driver gets
    one total per partition and column, and the values at the ranks asked for. Returns, per column, the quantiles in
    ``probs`` order, or None when the column has no value.
    """
    cols, probs, spark = list(columns), [float(p) for p in probs], df.sparkSession
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_i"), F.col(c).cast("double").alias("_v")) for i, c in enumerate(cols)
    ]))).where(F.col("_v").isNotNull())
    ranged = long.groupBy("_i", "_v").agg(F.count(F.lit(1)).alias("_n")).repartitionByRange("_i", "_v")
    ranged = ranged.withColumn("_part", F.spark_partition_id())
    counts = spark.read.schema(ranged.schema).parquet(write_parquet(ranged, run_dir(spark, "value_counts")))
    totals = counts.groupBy("_i", "_part").agg(F.sum("_n").alias("n")).orderBy("_i", "_part").collect()
    n_of = {i: sum(r["n"] for r in totals if r["_i"] == i) for i in range(len(cols))}
    wanted, before = [], dict.fromkeys(n_of, 0)
    for row in totals:
        i, start = row["_i"], before[row["_i"]]
        before[i] += row["n"]
        ranks = {r for p in probs for r in _ranks(n_of[i], p)[:2]}
        wanted += [(i, row["_part"], r, r - start) for r in sorted(ranks) if start <= r < before[i]]
    value = {}
    if wanted:
        upto = F.sum("_n").over(Window.partitionBy("_i", "_part").orderBy("_v"))
        asked = F.broadcast(spark.createDataFrame(wanted, "_i int, _part int, rank long, place long"))
        found = counts.withColumn("_upto", upto).join(asked, ["_i", "_part"])
        found = found.where((F.col("place") < F.col("_upto")) & (F.col("place") >= F.col("_upto") - F.col("_n")))
        value = {(r["_i"], r["rank"]): r["_v"] for r in found.select("_i", "rank", "_v").collect()}
    out: dict = {}
    for i, c in enumerate(cols):
        cuts = [_ranks(n_of[i], p) for p in probs] if n_of[i] else None
        out[c] = cuts and [value[i, lo] if lo == hi else (hi - pos) * value[i, lo] + (pos - lo) * value[i, hi]
                           for lo, hi, pos in cuts]
    return out


def cut_literal(cuts: list[float] | None):
    """The cut values as a literal ``array<double>`` column (NULL when there are none)."""
    if cuts is None:
        return F.lit(None).cast("array<double>")
    return F.array(*[F.lit(float(x)) for x in cuts]).cast("array<double>")


def pooled_cuts(df: DataFrame, value: str, probs: Sequence[float] = QUINTILES, exact: bool = True,
                accuracy: int = 100000) -> DataFrame:
    """One row holding the array ``cuts`` of quantiles of ``value`` (NULLs skipped).

    ``exact=True`` interpolates between order statistics at (n - 1) x prob
    (R's type 7), found by :func:`exact_quantiles` without gathering the
    column in one task; ``exact=False`` is one bounded-memory sketch.
    """
    if not exact:
        return df.agg(F.percentile_approx(value, list(probs), accuracy).cast("array<double>").alias("cuts"))
    cuts = exact_quantiles(df, [value], probs)[value]
    return df.sparkSession.range(1).select(cut_literal(cuts).alias("cuts"))


def cuts_as_rows(cuts: DataFrame, probs: Sequence[float] = QUINTILES) -> DataFrame:
    """(prob, cut) rows from the one-row cut array."""
    return cuts.select(F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"),
                                             F.col("cuts").alias("cut"))))


def classify(
    df: DataFrame,
    value: str,
    cuts: DataFrame,
    out: str = "class",
    labels: Sequence[str] = CLASS_LABELS,
    missing: str = "highest",
) -> DataFrame:
    """Put each value into ordered classes at the inner cuts (strict ``<``, so a value on a cut goes up).

    ``cuts`` is the one-row output of :func:`pooled_cuts` over the default
    quintile probabilities; its inner elements are the class boundaries.
    A NULL value falls through to the top class (``missing="highest"``, the
    study's rule) or stays NULL (``missing="null"``).
    """
    inner = len(labels) - 1
    joined = df.withColumn("_k", F.lit(1)).join(F.broadcast(cuts.withColumn("_k", F.lit(1))), "_k")
    v = F.col(value)
    expr = None
    for i in range(inner):
        cond = v < F.col("cuts")[i + 1]
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    top = F.lit(labels[-1]) if missing == "highest" else F.when(v.isNotNull(), F.lit(labels[-1]))
    return joined.withColumn(out, expr.otherwise(top)).drop("_k", "cuts")


def classify_many(
    df: DataFrame,
    values: dict[str, str],
    labels: Sequence[str] = CLASS_LABELS,
    missing: str = "highest",
    exact: bool = True,
) -> DataFrame:
    """Classify several columns at their own pooled quintile cuts, found together for all columns.

    ``values`` maps a value column to its output class column. Rules as in
    :func:`classify`.
    """
    probs = list(QUINTILES)
    if exact:
        found = exact_quantiles(df, list(values), probs)
        cut_cols = {c: cut_literal(found[c]) for c in values}
    else:
        row = df.agg(*[F.percentile_approx(c, probs, 100000).cast("array<double>").alias(f"_q{i}")
                       for i, c in enumerate(values)]).first()
        cut_cols = {c: cut_literal(row[f"_q{i}"]) for i, c in enumerate(values)}
    exprs = {}
    for c, out in values.items():
        v, cut = F.col(c), cut_cols[c]
        expr = None
        for j in range(len(labels) - 1):
            cond = v < cut[j + 1]
            expr = F.when(cond, F.lit(labels[j])) if expr is None else expr.when(cond, F.lit(labels[j]))
        top = F.lit(labels[-1]) if missing == "highest" else F.when(v.isNotNull(), F.lit(labels[-1]))
        exprs[out] = expr.otherwise(top)
    return df.withColumns(exprs)


def class_rank(c: str, labels: Sequence[str] = CLASS_LABELS):
    """0-based position of a class label in its order."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), F.col(c)).cast("int") - 1
