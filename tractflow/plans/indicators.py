"""Jobs computing tract-year indicators from the 2010-2019 survey measures, and their models.

Indicators are projections or per-tract windows over one row per tract and
year; the pooled cuts are one global aggregate; the collinearity and
ordinal fits reduce the rows to small matrices on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.functions.constants import CLASS_LABELS
from tractflow.operators import classes as cl
from tractflow.operators import panel as pn
from tractflow.operators.ordinal import ORDINAL_SCHEMA, fit_ordinal, ordinal_term_rows
from tractflow.operators.regression import vif_table
from tractflow.plans.measures import measure_rows, measures_2010_19
from tractflow.sources.tables import Tables

KEYS = ["geoid2010", "year"]
VIF_PREDICTORS = ["total_pop", "total_hh", "white_pop", "black_pop", "latinx_pop", "college", "u_pov", "med_hh_inc"]


def deflate_income(spark: SparkSession, folder: str) -> DataFrame:
    """Median household income in 2019 dollars per tract and year."""
    rows = measure_rows(measures_2010_19(Tables(spark, folder)), ["med_hh_inc"])
    return pn.deflate(rows, {"med_hh_inc": "med_hh_inc_real"}).select(*KEYS, "med_hh_inc_real")


def income_ratio_8020(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio of the 80th to the 20th income point per tract and year."""
    rows = measure_rows(measures_2010_19(Tables(spark, folder)), ["perc_20", "perc_80"])
    return rows.select(*KEYS, F.try_divide(F.col("perc_80"), F.col("perc_20")).alias("ratio_8020"))


def newcomer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of residents who moved in from elsewhere per tract and year."""
    rows = measure_rows(measures_2010_19(Tables(spark, folder)), ["local", "migrant"])
    return rows.select(*KEYS, pn.newcomers().alias("newcomers"))


def population_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of population since the tract's previous observed year; undefined growth is 1."""
    rows = measure_rows(measures_2010_19(Tables(spark, folder)), ["total_pop"])
    return rows.select(*KEYS, pn.growth("total_pop", "geoid2010", "year").alias("pop_growth"))


def change_score(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood change score from growth in white and Black population, graduates and real income."""
    long = measures_2010_19(Tables(spark, folder))
    rows = pn.deflate(measure_rows(long, ["white_pop", "black_pop", "college", "med_hh_inc"]),
                      {"med_hh_inc": "med_hh_inc_real"})
    parts = {"white_pop": 1, "black_pop": -1, "college": 1, "med_hh_inc_real": 1}
    return rows.select(*KEYS, pn.change_score(parts, "geoid2010", "year").alias("chng_score"))


def diversity_entropy(spark: SparkSession, folder: str) -> DataFrame:
    """Shannon entropy of racial and ethnic shares per tract and year, leaving out the other group."""
    groups = ["white_pop", "black_pop", "api_pop", "latinx_pop"]
    long = measures_2010_19(Tables(spark, folder))
    rows = long.groupBy(*KEYS).agg(*[
        F.max(F.when(F.col("descriptor") == d, F.col("total"))).alias(d) for d in ("total_pop", *groups)])
    return rows.select(*KEYS, pn.entropy(groups, "total_pop").alias("entropy"))


def income_rows(t: Tables) -> DataFrame:
    return measure_rows(measures_2010_19(t), ["med_hh_inc"])


def pooled_quintile_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled quintile cut points of median household income over all tracts and years."""
    return cl.cuts_as_rows(cl.pooled_cuts(income_rows(Tables(spark, folder)), "med_hh_inc"))


def income_classes(t: Tables) -> DataFrame:
    rows = income_rows(t)
    return cl.classify(rows, "med_hh_inc", cl.pooled_cuts(rows, "med_hh_inc"))


def quantile_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Five ordered classes of median income at pooled quintile cuts; missing incomes fall in Highest."""
    return income_classes(Tables(spark, folder)).select(*KEYS, "class")


def income_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tract-years per income class and year."""
    return income_classes(Tables(spark, folder)).groupBy("year", "class").agg(F.count(F.lit(1)).alias("tracts"))


def vif_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Tract predictors kept after dropping the most collinear until every VIF is at most 10."""
    rows = measure_rows(measures_2010_19(Tables(spark, folder)), VIF_PREDICTORS).dropna(subset=VIF_PREDICTORS)
    return vif_table(spark, rows, VIF_PREDICTORS)


def ordinal_logit_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Proportional-odds model of the income class on the policy zone and centred year; the zone row."""
    t = Tables(spark, folder)
    zones = t.tract_zones.select(F.col("geoid").alias("geoid2010"), "gea").where(F.col("gea").isNotNull())
    rows = income_classes(t).join(zones, "geoid2010").withColumn("time_c", (F.col("year") - 2009).cast("double"))
    fit = fit_ordinal(rows, "class", ["gea", "time_c"], CLASS_LABELS)
    return spark.createDataFrame(ordinal_term_rows(spark, fit, ["gea"]), ORDINAL_SCHEMA)
