"""Effect estimates and report tables over the tract panel.

The panel is written once to the shared location and read back, so the
several passes of collinearity pruning, least squares and the ordinal Newton
steps start from a materialised table. Every pass reduces the rows to small
matrices on the executors; the driver only solves them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractflow.functions.constants import CLASS_LABELS, PANEL_YEARS
from tractflow.operators import classes as cl
from tractflow.operators import effects as ef
from tractflow.operators.matching import nearest_matches, standardised
from tractflow.operators.ordinal import fit_ordinal_many
from tractflow.operators.regression import (
    clustered_errors, model_moments, ols_from_moments, prune_collinear, t_two_sided_p,
)
from tractflow.plans.panel import build_panel, materialise
from tractflow.sources.tables import Tables
from tractflow.sources.writers import run_dir, write_parquet

# Outcomes of the difference-in-differences and ordinal models.
OUTCOMES = ["gini", "ratio_8020", "chng_score", "entropy", "rntafflcl", "rntaffcty", "newcomers", "new_const"]
# Outcomes where a lower value is more desirable; negated before classing.
NEGATED = ["gini", "ratio_8020", "chng_score", "newcomers", "new_const"]
# Tract covariates of both models.
COVARIATES = [
    "college", "latinx_pop", "local", "migrant", "not_rb", "med_hh_inc", "pop_18_34", "pop_35_64", "pop_65plus",
    "pop_u18", "rb_mod", "rb_sev", "u_pov", "u_pov150", "white_pop", "black_pop", "api_pop", "other_pop",
]
DESIGN_TERMS = ["did", "time", "gea"]
ORDINAL_TERMS = ["gea", *COVARIATES]

DID_SCHEMA = T.StructType([
    T.StructField("var", T.StringType()), T.StructField("did", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("r_squared", T.DoubleType()),
    T.StructField("std_err", T.DoubleType()), T.StructField("significant", T.BooleanType()),
    T.StructField("n", T.LongType()), T.StructField("kept", T.ArrayType(T.StringType())),
])
ORDINAL_SCHEMA = T.StructType([
    T.StructField("var", T.StringType()), T.StructField("term", T.StringType()),
    T.StructField("estimate", T.DoubleType()), T.StructField("std_err", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("odds_ratio", T.DoubleType()),
    T.StructField("significant", T.BooleanType()), T.StructField("converged", T.BooleanType()),
    T.StructField("n", T.LongType()),
])


def _num(v) -> float | None:
    return None if v is None or not math.isfinite(v) else float(v)


def design_panel(panel: DataFrame) -> DataFrame:
    """Panel with the DiD design columns (treatment 1 for any zone, as in the models)."""
    return ef.did_design(panel, "year", "gea")


def full_covariates(panel: DataFrame) -> list[str]:
    """Covariates with values in every year that has any; one that a year lacks would remove all its rows from a fit."""
    counts = panel.groupBy("year").agg(*[F.count(c).alias(c) for c in COVARIATES]).collect()
    years = [row for row in counts if any(row[c] for c in COVARIATES)]
    return [c for c in COVARIATES if all(row[c] for row in years)]


def did_terms(designed: DataFrame, outcomes: list[str]) -> dict[str, list[str]]:
    """Per outcome, the terms of its DiD model: the design and the covariates that pruning keeps."""
    return pruned_terms(designed, outcomes, [*DESIGN_TERMS, *full_covariates(designed)], protect=DESIGN_TERMS)


def pruned_terms(panel: DataFrame, outcomes: list[str], terms: list[str], protect=("did",), tolerance: float = 10.0) -> dict[str, list[str]]:
    """Per outcome, the terms kept after VIF pruning over that outcome's complete cases."""
    moments = model_moments(panel, {o: terms for o in outcomes})
    return {outcome: [name for name, _ in prune_collinear(cross[1:, 1:], terms, tolerance, protect)]
            for (_, outcome), (_, _, cross) in moments.items()}


def main_sample(designed: DataFrame) -> DataFrame:
    """Rows of the main effect models: Pre and Post1, without the 1985 zone."""
    return designed.where((F.col("period") != "Post2") & (F.col("gea") != 2))


def did_fits(panel: DataFrame, outcomes: list[str] = OUTCOMES, alpha: float = 0.01) -> list[tuple]:
    """Covariate-adjusted DiD per outcome on the Pre/Post1 sample without the 1985 zone.

    The design terms always stay. Covariates that a whole year lacks are left out, so that rows from before and after
    enter each fit. Pruning runs on the whole panel; the fit uses the sample's complete cases over each outcome's kept
    terms, all outcomes in one pass.
    """
    designed = design_panel(panel)
    kept = did_terms(designed, outcomes)
    moments = model_moments(main_sample(designed), kept)
    rows = []
    for outcome in outcomes:
        if (None, outcome) not in moments:
            continue
        n, means, cross = moments[None, outcome]
        fit = ols_from_moments(n, means, cross, kept[outcome])
        j = fit["names"].index("did")
        p = fit["p_value"][j]
        rows.append((outcome, _num(fit["estimate"][j]), _num(p), _num(fit["r_squared"]), _num(fit["std_err"][j]),
                     bool(p < alpha) if p is not None and math.isfinite(p) else None, n, kept[outcome]))
    return rows


COEFFICIENT_SCHEMA = ("outcome string, term string, estimate double, std_err double, clustered_std_err double, "
                      "p_value double, n_rows long, n_tracts long")


def did_coefficient_rows(panel: DataFrame, outcomes: list[str] = OUTCOMES) -> list[tuple]:
    """Every term of the main effect models, with errors clustered by tract and p-values that rest on them."""
    designed = design_panel(panel)
    kept = did_terms(designed, outcomes)
    sample = main_sample(designed)
    moments = {outcome: x for (_, outcome), x in model_moments(sample, kept).items()}
    fits = {outcome: ols_from_moments(*moments[outcome], kept[outcome]) for outcome in moments}
    errors = clustered_errors(sample, "geoid2010", moments, fits) if fits else {}
    rows = []
    for outcome in outcomes:
        if outcome not in fits:
            rows += [(outcome, term, None, None, None, None, 0, 0) for term in ("intercept", *kept.get(outcome, DESIGN_TERMS))]
            continue
        fit, (tracts, clustered) = fits[outcome], errors[outcome]
        for term, estimate, error, robust in zip(fit["names"], fit["estimate"], fit["std_err"], clustered):
            p = t_two_sided_p(estimate / robust, tracts - 1) if robust > 0 else None
            rows.append((outcome, term, _num(estimate), _num(error), _num(robust), _num(p), fit["n"], tracts))
    return rows


def did_coefficients(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The main effect models in full: every term's coefficient, with errors that allow for repeated tracts."""
    panel = materialise(spark, build_panel(Tables(spark, folder)), "did_coefficient_panel", out_dir)
    return spark.createDataFrame(did_coefficient_rows(panel), COEFFICIENT_SCHEMA)


# Group pairs (control zone, treated zone) and period pairs (before, after) of the contrast table.
GROUP_PAIRS = [(0, 1), (0, 2), (1, 2)]
PERIOD_PAIRS = [("Pre", "Post1"), ("Pre", "Post2"), ("Post1", "Post2")]
CONTRAST_SCHEMA = T.StructType([
    T.StructField("contrast", T.StringType()), T.StructField("var", T.StringType()),
    T.StructField("did", T.DoubleType()), T.StructField("std_err", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("r_squared", T.DoubleType()),
    T.StructField("n", T.LongType()),
])


def did_contrast_fits(panel: DataFrame, outcomes: list[str] = OUTCOMES) -> list[tuple]:
    """The covariate-adjusted DiD for every zone pair x period pair, all fits in one pass over the panel.

    Each contrast keeps the rows of its two zones and two periods; treatment
    marks the second zone, time the second period. Each outcome uses the
    terms its main model kept after pruning over the whole panel, so the
    zone-1 Pre/Post1 contrast reproduces the main effect.
    """
    designed = design_panel(panel)
    kept = did_terms(designed, outcomes)
    # The main model's kept terms, with the zone column read as the contrast's own treatment flag.
    used = {o: ["treatment" if c == "gea" else c for c in terms] for o, terms in kept.items()}
    contrasts = []
    for g0, g1 in GROUP_PAIRS:
        for p0, p1 in PERIOD_PAIRS:
            treatment, time = (F.col("gea") == g1).cast("double"), (F.col("period") == p1).cast("double")
            contrasts.append(F.when(F.col("gea").isin(g0, g1) & F.col("period").isin(p0, p1), F.struct(
                F.lit(f"gea{g0}v{g1}_{p0}v{p1}").alias("contrast"), treatment.alias("treatment"), time.alias("time"),
                (treatment * time).alias("did"))))
    rows = designed.select(*COVARIATES, *outcomes, F.inline(F.array_compact(F.array(*contrasts))))
    out = []
    for (contrast, outcome), (n, means, cross) in sorted(model_moments(rows, used, "contrast").items()):
        fit = ols_from_moments(n, means, cross, used[outcome])
        j = fit["names"].index("did")
        out.append((contrast, outcome, _num(fit["estimate"][j]), _num(fit["std_err"][j]), _num(fit["p_value"][j]),
                    _num(fit["r_squared"]), n))
    return out


def did_contrasts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """DiD effects of each outcome for every pair of zones and pair of periods."""
    panel = materialise(spark, build_panel(Tables(spark, folder)), "did_contrast_panel", out_dir)
    return spark.createDataFrame(did_contrast_fits(panel), CONTRAST_SCHEMA)


def did_regression_results(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """DiD effect, p-value, R squared and standard error for each of the eight outcomes."""
    panel = materialise(spark, build_panel(Tables(spark, folder)), "did_regression_panel", out_dir)
    return spark.createDataFrame(did_fits(panel), DID_SCHEMA)


def outcome_classes(panel: DataFrame, outcomes: list[str] = OUTCOMES) -> DataFrame:
    """Panel with ``<outcome>_class`` columns at pooled quintiles, after negating the undesirable ones."""
    out = panel.withColumns({f"_o_{o}": (-F.col(o) if o in NEGATED else F.col(o)).cast("double") for o in outcomes})
    out = cl.classify_many(out, {f"_o_{o}": f"{o}_class" for o in outcomes})
    return out.drop(*[f"_o_{o}" for o in outcomes])


def ordinal_fits(spark: SparkSession, folder: str, out_dir: str | None = None) -> dict[str, dict]:
    """Per outcome, the proportional-odds fit of its class on zone and its pruned covariates."""
    panel = materialise(spark, build_panel(Tables(spark, folder)), "ordinal_panel", out_dir)
    classed = materialise(spark, outcome_classes(panel), "ordinal_classes", out_dir)
    numeric = classed.withColumns({c: F.col(c).cast("double") for c in ORDINAL_TERMS})
    terms = ["gea", *full_covariates(numeric)]
    kept = pruned_terms(numeric, OUTCOMES, terms, protect=("gea",))
    return fit_ordinal_many(numeric, {o: (f"{o}_class", kept.get(o, ["gea"])) for o in OUTCOMES}, CLASS_LABELS)


THRESHOLD_SCHEMA = T.StructType([
    T.StructField("var", T.StringType()), T.StructField("cut", T.IntegerType()),
    T.StructField("lower_class", T.StringType()), T.StructField("upper_class", T.StringType()),
    T.StructField("threshold", T.DoubleType()), T.StructField("std_err", T.DoubleType()),
    T.StructField("converged", T.BooleanType()), T.StructField("n", T.LongType()),
])


def ordinal_logit_thresholds(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The fitted cut points of each outcome's proportional-odds model, with standard errors.

    Cut k separates the k-th observed class from the next (logit P(class <=
    k) = threshold - x'beta), in the predictors' own units. Classes no row
    takes are left out, so an outcome has one cut fewer than its observed classes.
    """
    rows = []
    for o, fit in ordinal_fits(spark, folder, out_dir).items():
        levels = fit["levels"]
        for k, (th, se) in enumerate(zip(fit["theta"], fit.get("theta_std_err", []))):
            rows.append((o, k + 1, levels[k], levels[k + 1], _num(th), _num(se), bool(fit["converged"]),
                         int(fit["n"])))
    return spark.createDataFrame(rows, THRESHOLD_SCHEMA)


def ordinal_logit_results(spark: SparkSession, folder: str, out_dir: str | None = None,
                          alpha: float = 0.01) -> DataFrame:
    """Proportional-odds model of each outcome's class on zone and pruned covariates; the zone row."""
    fits = ordinal_fits(spark, folder, out_dir)
    rows = []
    for o in OUTCOMES:
        fit = fits[o]
        j = fit["names"].index("gea")
        b, s, p = fit["beta"][j], fit["std_err"][j], fit["p_value"][j]
        rows.append((o, "gea", _num(b), _num(s), _num(p), _num(math.exp(b)) if math.isfinite(b) else None,
                     bool(p < alpha) if math.isfinite(p) else None, bool(fit["converged"]), int(fit["n"])))
    return spark.createDataFrame(rows, ORDINAL_SCHEMA)


# Checks of the panel and of the effects.

LIKENESS = ["total_pop", "white_pop", "black_pop", "college", "med_hh_inc"]


def panel_gaps(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per year and model variable: tract-years, those where it is missing, and those that it alone keeps from the models.

    Every year has a row for every variable. ``sole_gap`` counts tract-years where no other covariate is missing; other
    outcomes don't matter.
    """
    panel = materialise(spark, build_panel(Tables(spark, folder)), "gap_panel", out_dir)
    names = F.array(*map(F.lit, [*OUTCOMES, *COVARIATES]))
    gaps = F.size(F.filter(F.array(*COVARIATES), lambda x: x.isNull()))
    values = F.arrays_zip(names.alias("variable"), F.array(*[F.col(c).cast("double") for c in (*OUTCOMES, *COVARIATES)]).alias("value"))
    missing, others = F.col("value").isNull(), F.col("gaps") - F.col("variable").isin(COVARIATES).cast("int")
    counts = panel.select("year", gaps.alias("gaps"), F.inline(values).alias("variable", "value")).groupBy("year", "variable").agg(
        F.count(F.lit(1)).alias("tract_years"), F.count_if(missing).alias("missing"), F.count_if(missing & (others == 0)).alias("sole_gap"))
    years = spark.range(1).select(F.explode(F.array(*map(F.lit, PANEL_YEARS))).alias("year"))
    return years.select("year", F.explode(names).alias("variable")).join(F.broadcast(counts), ["year", "variable"], "left").fillna(0)


def matched_effects(panel: DataFrame, pairs: DataFrame, outcomes: list[str] = OUTCOMES) -> DataFrame:
    """(outcome, pairs, effect, std_err): how the changes of matched tracts differ between Pre and Post1."""
    changes = panel.groupBy("geoid2010").agg(*[
        (F.avg(F.when(F.col("period") == "Post1", F.col(o))) - F.avg(F.when(F.col("period") == "Pre", F.col(o)))).alias(o)
        for o in outcomes])
    other = changes.select(F.col("geoid2010").alias("match"), *[F.col(o).alias(f"_{o}") for o in outcomes])
    both = pairs.join(changes, "geoid2010").join(other, "match")
    stats = both.agg(*[f(F.col(o) - F.col(f"_{o}")).alias(f"{o}_{name}") for o in outcomes
                       for name, f in (("n", F.count), ("mean", F.avg), ("sd", F.stddev_samp))])
    return stats.select(F.inline(F.array(*[F.struct(
        F.lit(o).alias("outcome"), F.col(f"{o}_n").alias("pairs"), F.col(f"{o}_mean").alias("effect"),
        (F.col(f"{o}_sd") / F.sqrt(f"{o}_n")).alias("std_err")) for o in outcomes])))


def matched_controls(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The policy's effect from pairs: each tract of the 2009 expansion and the unzoned tract most like it in 2009.

    The pairs are written with their distance.
    """
    panel = materialise(spark, build_panel(Tables(spark, folder)), "matching_panel", out_dir)
    before = standardised(panel.where((F.col("year") == 2009) & F.col("gea").isin(0, 1)), LIKENESS)
    pairs = nearest_matches(before.where("gea = 1"), before.where("gea = 0"), "geoid2010", LIKENESS)
    return matched_effects(panel, materialise(spark, pairs, "matched_pairs", out_dir))


# Report tables.

def yearly_outcome_means(panel: DataFrame, outcomes: list[str]) -> DataFrame:
    """Unweighted mean of each outcome per (outcome, year, treatment), control 0 and the 2009 zone 1."""
    designed = design_panel(panel).where(F.col("gea").isin(0, 1))
    stacked = designed.select("year", "treatment", F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("value")) for o in outcomes])))
    return ef.group_means(stacked, ["outcome", "year", "treatment"], {"value": "mean"}, count_as="rows")


def outcome_period_means(yearly: DataFrame) -> DataFrame:
    """Per (outcome, treatment): mean of yearly means in Pre and in Post1."""
    p = F.when(F.col("year") < 2010, "Pre").when(F.col("year") < 2017, "Post1")
    return yearly.groupBy("outcome", "treatment").agg(
        F.avg(F.when(p == "Pre", F.col("mean"))).alias("pre"),
        F.avg(F.when(p == "Post1", F.col("mean"))).alias("post1"),
    )


def trends(yearly: DataFrame) -> DataFrame:
    """Each group's yearly mean relative to its first available year: x / x_first - 1."""
    w = Window.partitionBy("outcome", "treatment").orderBy("year").rowsBetween(Window.unboundedPreceding,
                                                                                Window.unboundedFollowing)
    base = F.first("mean", ignorenulls=True).over(w)
    return yearly.withColumn("trend", F.try_divide(F.col("mean"), base) - 1)


def expected_growth(period: DataFrame) -> DataFrame:
    """Control growth per outcome: (Post1_0 - Pre_0) / Pre_0."""
    control = period.where(F.col("treatment") == 0)
    return control.select("outcome", F.try_divide(F.col("post1") - F.col("pre"), F.col("pre")).alias("growth"))


def outcome_residuals(panel: DataFrame, growth: DataFrame, outcomes: list[str]) -> DataFrame:
    """Per treated tract and outcome, deviation from control-expected growth, clamped to +-5."""
    designed = design_panel(panel).where(F.col("gea") == 1)
    stacked = designed.select("geoid2010", "year", F.lit(1).alias("treatment"), F.inline(F.array(*[
        F.struct(F.lit(o).alias("outcome"), F.col(o).cast("double").alias("value")) for o in outcomes])))
    joined = stacked.join(F.broadcast(growth), "outcome")
    # A single grouped pass over all outcomes: endpoints per (outcome, tract), then the residual.
    period = F.when(F.col("year") < 2010, "Pre").when(F.col("year") < 2017, "Post1")
    rows = (joined.where(period.isNotNull() & F.col("value").isNotNull())
            .groupBy("outcome", "geoid2010", "year").agg(F.avg("value").alias("_v"), F.first("growth").alias("g")))
    rows = rows.withColumn("_p", F.when(F.col("year") < 2010, "Pre").otherwise("Post1"))
    ends = rows.groupBy("outcome", "geoid2010").agg(
        F.min_by("_v", "year").alias("first"), F.max_by("_v", "year").alias("last"), F.first("g").alias("growth"),
        F.max((F.col("_p") == "Pre").cast("int")).alias("_pre"), F.max((F.col("_p") == "Post1").cast("int"))
        .alias("_post"),
    )
    both = (F.col("_pre") == 1) & (F.col("_post") == 1)
    expect = F.col("first") * F.col("growth")
    resid = (F.col("last") - F.col("first")) - expect
    pct = F.when(expect != 0, F.when(resid / expect > 5, 5.0).when(resid / expect < -5, -5.0)
                 .otherwise(resid / expect)).when(resid > 0, 5.0).when(resid < 0, -5.0).when(resid == 0, 0.0)
    return ends.select("outcome", "geoid2010", "first", "last", F.when(both, resid).alias("residual"),
                       F.when(both, pct).alias("perc_residual"))


def _estimates(spark: SparkSession, panel: DataFrame) -> DataFrame:
    rows = [(r[0], r[1], r[4]) for r in did_fits(panel)]
    return spark.createDataFrame(rows, "outcome string, did double, std_err double")


def report_tables(spark: SparkSession, folder: str, out_dir: str | None = None,
                  outcomes: list[str] = OUTCOMES, with_affordability: bool = True) -> dict[str, DataFrame]:
    """All report tables for the modelled outcomes, built on one materialised panel."""
    panel = materialise(spark, build_panel(Tables(spark, folder), with_affordability), "report_panel", out_dir)
    yearly = yearly_outcome_means(panel, outcomes)
    period = outcome_period_means(yearly)
    growth = expected_growth(period)
    tables = {
        "trends": trends(yearly),
        "control_growth": growth,
        "residuals": outcome_residuals(panel, growth, outcomes),
    }
    if with_affordability:
        estimates = _estimates(spark, panel)
        tables["counterfactual_path"] = ef.counterfactual_path(period, estimates, "outcome")
        tables["explained_share"] = ef.explained_share(period, estimates, "outcome")
    return tables


def trend_residuals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each treated tract's deviation from control-expected growth per outcome, clamped to +-5."""
    outcomes = [o for o in OUTCOMES if o not in ("rntafflcl", "rntaffcty")]
    return report_tables(spark, folder, out_dir, outcomes, with_affordability=False)["residuals"]


def counterfactual_path(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Counterfactual path, midpoint, modelled effect and one-standard-error band per outcome."""
    return report_tables(spark, folder, out_dir)["counterfactual_path"]


def explained_share(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Share of the treated group's gap that the modelled effect explains, per outcome."""
    return report_tables(spark, folder, out_dir)["explained_share"]


def effect_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every report table and return one summary row per outcome."""
    tables = report_tables(spark, folder, out_dir)
    base = run_dir(spark, "effect_report", out_dir)
    for name, df in tables.items():
        write_parquet(df, f"{base}/{name}")
    res = tables["residuals"].groupBy("outcome").agg(
        F.count("residual").alias("treated_tracts"), F.avg("perc_residual").alias("mean_perc_residual"))
    return (
        tables["explained_share"]
        .join(tables["control_growth"], "outcome", "left")
        .join(res, "outcome", "left")
    )
