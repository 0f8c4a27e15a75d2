"""Assemble the tract-by-year panel from every vintage, and the panel's derived measures.

The panel is one lazy plan: the three measure vintages are stacked and
widened with a declared descriptor list, then permit activity, zones and
(optionally) affordability are joined on (tract, year). Growth, change score
and the 2009 imputation are windows partitioned by tract; the yearly shares
use a small per-year aggregate broadcast back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.functions.constants import PANEL_YEARS
from tractflow.operators import panel as pn
from tractflow.operators import permits as pm
from tractflow.plans.housing import affordability_all_years
from tractflow.plans.measures import measures_2000, measures_2009, measures_2010_19
from tractflow.plans.permits import activity
from tractflow.sources.tables import Tables
from tractflow.sources.writers import read_back, run_dir, write_parquet

KEYS = ["geoid2010", "year"]

# Named measures carried into the panel, in panel order.
MEASURES = [
    "total_pop", "total_hh", "white_pop", "black_pop", "api_pop", "other_pop", "latinx_pop", "hs_or_less",
    "college", "pop_u18", "pop_18_34", "pop_35_64", "pop_65plus", "u_pov", "u_pov150", "not_rb", "rb_mod",
    "rb_sev", "local", "migrant", "med_hh_inc",
]
ACTIVITY = {"new_const": "new_const", "demolitions": "demos", "alts_and_rnwls": "alts_rnwls",
            "net_new_units": "new_units"}
DERIVED = ["gini", "ratio_8020", "chng_score", "entropy", "rntafflcl", "rntaffcty", "newcomers", "cnstprop",
           "demoprop", "newhhprop"]
# Outcomes of inequality, diversity and affordability whose citywide trends are followed.
TREND_OUTCOMES = ["gini", "ratio_8020", "newcomers", "entropy", "chng_score", "rntafflcl", "rntaffcty"]
PANEL_COLUMNS = ["geoid2010", "boro", "gea", "year", "period", *MEASURES, *ACTIVITY.values(), *DERIVED]
ENTROPY_GROUPS = ["white_pop", "black_pop", "api_pop", "latinx_pop"]
CHANGE_PARTS = {"white_pop": 1, "black_pop": -1, "college": 1, "med_hh_inc": 1}


def stacked_measures(t: Tables) -> DataFrame:
    """Measures of 2000, 2009 and 2010-2019 on 2010 tracts, in one long table."""
    long = measures_2000(t).unionByName(measures_2009(t)).unionByName(measures_2010_19(t))
    return long.where(F.col("geoid2010").isNotNull())


def with_outcomes(wide: DataFrame) -> DataFrame:
    """Deflate median income in place and add the income ratio, newcomer share, entropy and change score."""
    return pn.deflate(wide, {"med_hh_inc": "med_hh_inc"}).withColumns({
        "ratio_8020": F.try_divide(F.col("perc_80"), F.col("perc_20")),
        "newcomers": pn.newcomers(),
        "entropy": pn.entropy(ENTROPY_GROUPS, "total_pop"),
        "chng_score": pn.change_score(CHANGE_PARTS, "geoid2010", "year"),
    })


def build_panel(t: Tables, with_affordability: bool = True, lag_within: str = "entity") -> DataFrame:
    """The tract-by-year panel: one row per year with measures of each 2010 tract in the zone table.

    Affordability ties are resolved to the highest tier so the panel keeps
    one row per tract and year. Only median income is deflated, in place.
    """
    wide = pn.widen(stacked_measures(t), KEYS, MEASURES + ["gini", "perc_20", "perc_80"])
    zones = t.tract_zones.select(F.col("geoid").alias("geoid2010"), "boro", F.coalesce("gea", F.lit(0)).alias("gea"))
    act = activity(t).select(*KEYS, *[F.col(a).cast("double").alias(b) for a, b in ACTIVITY.items()])
    panel = wide.join(zones, "geoid2010").join(act, KEYS, "left")
    if with_affordability:
        aff = affordability_all_years(t, ties="last").select(*KEYS, "rntafflcl", "rntaffcty")
        panel = panel.join(aff, KEYS, "left")
    else:
        panel = panel.withColumns({"rntafflcl": F.lit(None).cast("double"), "rntaffcty": F.lit(None).cast("double")})
    panel = with_outcomes(panel).withColumn("period", pn.label_periods("year"))
    panel = pn.impute_flow(panel, "new_units", "total_hh", "geoid2010", "year", lag_within=lag_within)
    panel = pm.year_shares(panel, {"new_const": "cnstprop", "demos": "demoprop", "new_units": "newhhprop"})
    return panel.select(*PANEL_COLUMNS)


def materialise(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None = None) -> DataFrame:
    """Write a frame to a run folder of the shared location and read it back, cutting its lineage."""
    path = write_parquet(df, run_dir(spark, job, out_dir))
    return read_back(spark, path, df)


def tract_panel(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The 40-column tract-by-year panel, written to the shared location and read back."""
    return materialise(spark, build_panel(Tables(spark, folder)), "tract_panel", out_dir)


def impute_net_units_2009(spark: SparkSession, folder: str) -> DataFrame:
    """2009 net new units, filled from the household change since 2000 divided by nine when missing.

    One row per 2010 tract with 2009 measures: the 2000 and 2009 household
    totals, the recorded value (NULL when no completions exist for 2009)
    and the filled value, rounded half to even.
    """
    t = Tables(spark, folder)
    hh = stacked_measures(t).where(F.col("descriptor") == "total_hh").where(F.col("year").isin(2000, 2009))
    rows = hh.select(*KEYS, F.col("total").alias("total_hh"))
    units = pm.completions_by_year(t.unit_completions).select(*KEYS, F.col("net_new_units").alias("recorded"))
    rows = rows.join(units, KEYS, "left").withColumn("new_units", F.col("recorded"))
    filled = pn.impute_flow(rows, "new_units", "total_hh", "geoid2010", "year")
    prev = filled.where(F.col("year") == 2000).select("geoid2010", F.col("total_hh").alias("total_hh_2000"))
    return (
        filled.where(F.col("year") == 2009)
        .join(prev, "geoid2010", "left")
        .select("geoid2010", "year", "total_hh_2000", "total_hh", "recorded", "new_units")
    )


def outcome_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Citywide mean of each outcome from 2000 to 2019, and its change since the outcome's first known mean.

    Means are unweighted over the tracts of the zone table. There is no change score in 2000, the first year; its mean is
    taken from 2009. Every outcome has a row for every year.
    """
    t = Tables(spark, folder)
    needed = ["total_pop", *ENTROPY_GROUPS, "college", "med_hh_inc", "local", "migrant", "gini", "perc_20", "perc_80"]
    wide = pn.widen(stacked_measures(t), KEYS, needed)
    tracts = t.tract_zones.select(F.col("geoid").alias("geoid2010"))
    aff = affordability_all_years(t, ties="last").select(*KEYS, "rntafflcl", "rntaffcty")
    rows = with_outcomes(wide.join(tracts, "geoid2010", "left_semi")).join(aff, KEYS, "left")
    return pn.relative_trends(rows, TREND_OUTCOMES, PANEL_YEARS, back_filled=["chng_score"])
