"""Difference-in-differences design and effect report tables.

Design columns are projections. Group means are one aggregate; the report
tables (control growth, residuals, counterfactual paths, explained shares)
work on those small per-group-and-year means, except the tract residuals,
which are one aggregate per tract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.functions.columns import clamp, ratio
from tractflow.operators.panel import label_periods


def did_design(df: DataFrame, time: str = "year", group: str = "gea", origin: int = 2009,
               cuts: Sequence[int] = (2010, 2017), treated: Sequence[int] = (1, 2)) -> DataFrame:
    """Add period, time, treatment, did and time_c.

    period: Pre before the first cut, Post1 before the second, else Post2;
    time: 0 in Pre else 1; treatment: 1 for a treated zone, 0 for zone 0,
    NULL when the zone is unknown; did = time x treatment; time_c = year - origin.
    """
    g = F.col(group)
    treatment = F.when(g.isin(list(treated)), F.lit(1)).when(g.isNotNull(), F.lit(0))
    period = label_periods(time, cuts)
    t = F.when(period == "Pre", F.lit(0)).otherwise(F.lit(1))
    return df.withColumns({
        "period": period,
        "time": t,
        "treatment": treatment,
    }).withColumns({
        "did": F.col("time") * F.col("treatment"),
        "time_c": (F.col(time) - origin).cast("int"),
    })


def group_means(df: DataFrame, by: Sequence[str], cols: dict[str, str], weight: str | None = None,
                count_as: str | None = "rows") -> DataFrame:
    """Mean of each column per group, NULLs skipped; unweighted unless ``weight`` is given.

    The study passed a weight that its mean ignored, so its means are
    unweighted; ``weight="total_pop"`` gives the weighted alternative.
    """
    aggs = []
    for c, out in cols.items():
        if weight:
            w = F.when(F.col(c).isNotNull(), F.col(weight))
            aggs.append(ratio(F.sum(F.col(c) * F.col(weight)), F.sum(w)).alias(out))
        else:
            aggs.append(F.avg(c).alias(out))
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*by).agg(*aggs)


def period_means(yearly: DataFrame, value: str, group: str = "treatment", time: str = "year",
                 periods: Sequence[str] = ("Pre", "Post1")) -> DataFrame:
    """Per group, the mean of the yearly means within each period (not pooled means)."""
    p = label_periods(time)
    return yearly.groupBy(group).agg(
        *[F.avg(F.when(p == name, F.col(value))).alias(name.lower()) for name in periods]
    )


def control_growth(yearly: DataFrame, value: str, group: str = "treatment") -> DataFrame:
    """Growth from Pre to Post1 per group; the control group's row is the expected rate."""
    pm = period_means(yearly, value, group)
    return pm.select(group, "pre", "post1", ratio(F.col("post1") - F.col("pre"), F.col("pre")).alias("growth"))


def counterfactual_path(means: DataFrame, estimate: DataFrame, key: str = "outcome") -> DataFrame:
    """Counterfactual points for each outcome from period means and the modelled effect.

    ``means`` has (key, treatment, pre, post1); ``estimate`` has (key, did,
    std_err). With s = post1_0 - pre_0: cf = pre_1 + s; mid = pre + s / 2;
    eff = cf + did; band eff +- std_err. Points: Pre at 2010, mid at 2013,
    the rest at 2016; the control keeps only Pre and Post1; the band has zero
    width at mid. Bounds are NULL where the standard error is unknown.
    """
    wide = means.groupBy(key).agg(
        *[F.max(F.when(F.col("treatment") == g, F.col(c))).alias(f"{c}_{g}")
          for g in (0, 1) for c in ("pre", "post1")]
    ).join(estimate.select(key, "did", "std_err"), key, "left")
    s = F.col("post1_0") - F.col("pre_0")
    cf = F.col("pre_1") + s
    eff = cf + F.col("did")

    def pt(series, x, y, lo=None, hi=None):
        return F.struct(F.lit(series).alias("series"), F.lit(x).alias("x_year"), y.cast("double").alias("y"),
                        (lo if lo is not None else y).cast("double").alias("lower"),
                        (hi if hi is not None else y).cast("double").alias("upper"))

    se = F.col("std_err")
    points = F.array(
        pt("control", 2010, F.col("pre_0")),
        pt("control", 2016, F.col("post1_0")),
        pt("treated", 2010, F.col("pre_1")),
        pt("treated", 2016, F.col("post1_1")),
        pt("counterfactual", 2010, F.col("pre_1")),
        pt("counterfactual", 2013, F.col("pre_1") + s / 2),
        pt("counterfactual", 2016, cf),
        pt("modelled", 2013, F.col("pre_1") + s / 2),
        pt("modelled", 2016, eff, eff - se, eff + se),
    )
    return wide.select(key, F.inline(points))


def explained_share(means: DataFrame, estimate: DataFrame, key: str = "outcome",
                    method: str = "of_gap") -> DataFrame:
    """Share of the treated group's gap to its counterfactual that the modelled effect explains.

    ``of_gap`` (default): explained = clamp(1 - (post1_1 - eff) / (post1_1 - cf), 0, 1);
    ``of_total_change``: unexplained = min(|1 - did / (post1_1 - cf)|, 1).
    A zero gap counts as fully explained when the effect is 0, else by sign. Unknown means or effects give NULL.
    """
    wide = means.groupBy(key).agg(
        *[F.max(F.when(F.col("treatment") == g, F.col(c))).alias(f"{c}_{g}")
          for g in (0, 1) for c in ("pre", "post1")]
    ).join(estimate.select(key, "did"), key, "left")
    cf = F.col("pre_1") + (F.col("post1_0") - F.col("pre_0"))
    gap = F.col("post1_1") - cf
    eff = cf + F.col("did")
    if method == "of_gap":
        raw = 1 - F.try_divide(F.col("post1_1") - eff, gap)
        zero_gap = F.when(F.col("did") == 0, F.lit(1.0)).when((F.col("post1_1") - eff) > 0, F.lit(0.0)).otherwise(
            F.lit(1.0))
        known = gap.isNotNull() & F.col("did").isNotNull()
        explained = F.when(known, F.when(gap != 0, clamp(raw, 0.0, 1.0)).otherwise(zero_gap))
    elif method == "of_total_change":
        share = F.abs(1 - F.try_divide(F.col("did"), gap))
        unexplained = F.when(share.isNotNull(), F.least(share, F.lit(1.0)))
        explained = 1 - unexplained
    else:
        raise ValueError(f"unknown method {method!r}")
    return wide.select(key, "did", cf.alias("counterfactual"), F.col("post1_1").alias("actual"),
                       explained.alias("explained"), (1 - explained).alias("unexplained"))


def significance(p: str | Column, estimate: str | Column, term: str | Column, digits: int = 3,
                 round_first: bool = True) -> tuple[Column, Column]:
    """Stars judged on p (rounded half to even to ``digits`` first, as the study does) and a label."""
    p = F.col(p) if isinstance(p, str) else p
    est = F.col(estimate) if isinstance(estimate, str) else estimate
    term = F.col(term) if isinstance(term, str) else term
    pj = F.bround(p, digits) if round_first else p
    stars = (F.when(pj < 0.001, "***").when(pj < 0.01, "**").when(pj < 0.05, "*").when(pj < 0.1, ".")
             .otherwise(""))
    label = F.concat(term, F.lit(": "), F.format_string(f"%.{digits}f", F.bround(est, digits)), stars)
    return stars, label
