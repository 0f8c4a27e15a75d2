"""Area-by-year panel measures: deflation, ratios, growth, change score, entropy, periods.

Every measure is a projection over one row per area and year, or a window
partitioned by area (a handful of years per partition), so nothing here
shuffles more than once per area.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractflow.functions.columns import col, ratio
from tractflow.functions.constants import PRICE_MULTIPLIERS


def widen(long: DataFrame, keys: Sequence[str], descriptors: Sequence[str]) -> DataFrame:
    """Long (keys, descriptor, total) to one row per key with a column per descriptor.

    The descriptor list is given, so the pivot needs no extra pass to find
    its values; an absent cell is NULL.
    """
    return long.groupBy(*keys).pivot("descriptor", list(descriptors)).agg(F.first("total"))


def multiplier_for(year: str | Column, multipliers: Mapping[int, float] = PRICE_MULTIPLIERS) -> Column:
    lookup = F.create_map(*[F.lit(x) for kv in sorted(multipliers.items()) for x in kv])
    return F.try_element_at(lookup, col(year))


def deflate(df: DataFrame, cols: Mapping[str, str], year: str = "year",
            multipliers: Mapping[int, float] = PRICE_MULTIPLIERS) -> DataFrame:
    """Add ``out = value x the year's multiplier`` for each ``value: out`` in ``cols``."""
    m = multiplier_for(year, multipliers)
    return df.withColumns({out: F.col(c) * m for c, out in cols.items()})


def growth(x: str | Column, entity: str, time: str, undefined: float | None = 1.0) -> Column:
    """Growth since the entity's previous observation: (x - lag x) / lag x.

    NULL in the entity's first observation. When the previous value is 0 or
    either value is NULL, the growth is ``undefined`` (1 in the study).
    """
    w = Window.partitionBy(entity).orderBy(time)
    prev = F.lag(col(x)).over(w)
    first = F.row_number().over(w) == 1
    g = F.try_divide(col(x) - prev, prev)
    filled = g if undefined is None else F.coalesce(g, F.lit(float(undefined)))
    return F.when(~first, filled)


def change_score(parts: Mapping[str, int], entity: str, time: str, undefined: float | None = 1.0) -> Column:
    """|sum of signed growths| / number of parts; NULL in the entity's first observation.

    ``parts`` maps a column to +1 or -1: the study uses white +1, Black -1,
    college +1 and real income +1.
    """
    total = None
    for c, sign in parts.items():
        g = growth(c, entity, time, undefined) * sign
        total = g if total is None else total + g
    return F.abs(total) / len(parts)


def entropy(parts: Sequence[str], total: str) -> Column:
    """Shannon entropy sum p ln(1/p) of group shares p = part / total; undefined terms count 0."""
    out = None
    for c in parts:
        p = F.try_divide(F.col(c), F.col(total))
        term = F.coalesce(F.when(p > 0, -p * F.ln(p)), F.lit(0.0))
        out = term if out is None else out + term
    return out


def label_periods(time: str | Column, cuts: Sequence[int] = (2010, 2017),
                  labels: Sequence[str] = ("Pre", "Post1", "Post2")) -> Column:
    """Label of the first period whose cut the time is below; the last label otherwise."""
    t = col(time)
    expr = None
    for cut, label in zip(cuts, labels):
        expr = F.when(t < cut, F.lit(label)) if expr is None else expr.when(t < cut, F.lit(label))
    return expr.otherwise(F.lit(labels[len(cuts)]))


def impute_flow(panel: DataFrame, flow: str, stock: str, entity: str, time: str,
                year: int = 2009, span: int = 9, lag_within: str = "entity") -> DataFrame:
    """Fill a missing flow in ``year`` with round((stock - previous stock) / span), half to even.

    The previous stock is the entity's previous observation
    (``lag_within="entity"``). ``lag_within="period"`` reproduces the study,
    whose table was grouped by year, so the lag read the previous area of the
    same year in area order.
    """
    if lag_within == "entity":
        w = Window.partitionBy(entity).orderBy(time)
    elif lag_within == "period":
        w = Window.partitionBy(time).orderBy(entity)
    else:
        raise ValueError(f"unknown lag_within {lag_within!r}")
    est = F.bround((F.col(stock) - F.lag(stock).over(w)) / span, 0)
    return panel.withColumn(flow, F.when((F.col(time) == year) & F.col(flow).isNull(), est).otherwise(F.col(flow)))


def newcomers(local: str = "local", migrant: str = "migrant") -> Column:
    """Share of residents who moved in: migrant / (local + migrant)."""
    return ratio(F.col(migrant), F.col(local) + F.col(migrant))


def relative_trends(rows: DataFrame, outcomes: Sequence[str], years: Sequence[int], back_filled: Sequence[str] = ()) -> DataFrame:
    """(outcome, year, mean, relative): yearly means, and their change since the outcome's first known mean.

    Each outcome has a row for each of ``years``, NULL without data. Outcomes in ``back_filled`` take the next year's mean in
    the first year if they have none. Rows shrink to one per year before anything is ordered.
    """
    means = rows.groupBy("year").agg(*[F.avg(c).alias(c) for c in outcomes])
    grid = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, years))).alias("year"))
    known = grid.join(F.broadcast(means), "year", "left").select("year", F.inline(F.array(*[
        F.struct(F.lit(c).alias("outcome"), F.col(c).cast("double").alias("mean")) for c in outcomes])))
    by_year = Window.partitionBy("outcome").orderBy("year")
    fills = F.col("outcome").isin(list(back_filled)) & (F.col("year") == min(years))
    filled = known.withColumn("mean", F.coalesce("mean", F.when(fills, F.lead("mean").over(by_year))))
    first = F.first("mean", ignorenulls=True).over(by_year.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return filled.select("outcome", "year", "mean", (F.try_divide("mean", first) - 1).alias("relative"))
