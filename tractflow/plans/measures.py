"""Jobs that turn census and survey extracts into named tract measures on 2010 boundaries.

Each public function takes ``(spark, folder)``: the folder holds the input
tables as ``{name}.parquet``. Functions whose job writes tables also take
``out_dir`` (default: a run folder under the shared checkpoint location).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.functions.constants import INCOME_BINS, PRICE_MULTIPLIERS, STUDY_COUNTIES
from tractflow.operators import crosswalk as xw
from tractflow.operators import measures as ms
from tractflow.operators.inequality import (
    binned_inequality, gini_error_range as error_range, inequality_from_wide, replace_bins_with_inequality,
)
from tractflow.sources.tables import Tables
from tractflow.sources.writers import read_back, run_dir, write_parquet

SURVEY_YEARS = tuple(range(2010, 2020))


# Builders over a Tables accessor, shared by the jobs below and the panel.

def dictionary(t: Tables) -> DataFrame:
    return t.derived("dictionary", lambda: ms.variable_dictionary(t.variable_codes))


def crosswalk(t: Tables) -> DataFrame:
    return t.derived("crosswalk", lambda: xw.build_crosswalk(t.tract_links))


def measures_2010_19(t: Tables) -> DataFrame:
    """(geoid2010, descriptor, total, year) for the 2010-2019 surveys, already on 2010 tracts."""
    return t.derived("measures_2010_19", lambda: _measures_2010_19(t))


def _measures_2010_19(t: Tables) -> DataFrame:
    rows = ms.survey_rows(t.survey_estimates, SURVEY_YEARS)
    codes = ms.vintage_codes(dictionary(t), "acs")
    long = ms.rollup_measures(rows, codes, ["geoid", "year"], "estimate")
    return long.select(F.col("geoid").alias("geoid2010"), "descriptor", "total", "year")


def measures_2009_on_2000_tracts(t: Tables) -> DataFrame:
    """(geoid, descriptor, total) of the 2009 survey, on 2000 tracts, before any reapportioning."""
    rows = ms.survey_rows(t.survey_estimates, (2009,))
    codes = ms.vintage_codes(dictionary(t), "acs09")
    return ms.rollup_measures(rows, codes, ["geoid"], "estimate")


def measures_2000_on_2000_tracts(t: Tables) -> DataFrame:
    """(geoid, descriptor, total) of the 2000 census, with migrants per year (divided by 5)."""
    # Rows equal in (geoid, variable) are copies of one count: keep one.
    counts = ms.study_rows(t.decennial_counts, "geoid", STUDY_COUNTIES).dropDuplicates(["geoid", "variable"])
    codes = ms.vintage_codes(dictionary(t), "dec2000")
    long = ms.rollup_measures(counts, codes, ["geoid"], "value", match=(("variable", "code"), ("sumfile", "sumfile")))
    return ms.rescale_measure(long, {"migrant": 5.0})


def moved_to_2010(long_2000_tracts: DataFrame, t: Tables, year: int) -> DataFrame:
    """Replace income bins by Gini and income points, then move every measure by population weight."""
    with_ineq = replace_bins_with_inequality(long_2000_tracts, ["geoid"])
    moved = xw.reapportion(with_ineq, crosswalk(t), xw.POP_WEIGHT, "geoid", ["descriptor"], "total")
    return moved.withColumn("year", F.lit(year))


def measures_2009(t: Tables) -> DataFrame:
    return moved_to_2010(measures_2009_on_2000_tracts(t), t, 2009)


def measures_2000(t: Tables) -> DataFrame:
    return moved_to_2010(measures_2000_on_2000_tracts(t), t, 2000)


def measure_rows(long: DataFrame, descriptors: list[str], keys=("geoid2010", "year")) -> DataFrame:
    """One row per key having any of ``descriptors``, with a column per descriptor (NULL when absent)."""
    return long.where(F.col("descriptor").isin(descriptors)).groupBy(*keys).agg(
        *[F.max(F.when(F.col("descriptor") == d, F.col("total"))).alias(d) for d in descriptors]
    )


# Jobs.

def variable_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Each vintage's descriptor codes: ``acs`` (2010 on), ``acs09`` (2009) and ``dec2000``."""
    return dictionary(Tables(spark, folder))


def survey_extract_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate the survey extract: write clean rows by year and quarantined rows with a reason.

    Returns the clean rows: distinct, in the study counties, with a code of
    their year's vintage, and the not-computable margin sentinel blanked.
    """
    t = Tables(spark, folder)
    tagged = ms.validate_survey(t.survey_estimates, dictionary(t)).persist()
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    base = run_dir(spark, "survey_extract_validation", out_dir)
    write_parquet(clean, f"{base}/clean", ["year"])
    write_parquet(tagged.where(F.col("reason").isNotNull()), f"{base}/quarantine")
    tagged.unpersist()
    return read_back(spark, f"{base}/clean", clean)


def survey_2010_19_measures(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Named measures per 2010 tract and year, 2010-2019, written as one table partitioned by year."""
    long = measures_2010_19(Tables(spark, folder))
    path = write_parquet(long, run_dir(spark, "survey_2010_19_measures", out_dir), ["year"])
    return read_back(spark, path, long)


def survey_2009_measures(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """2009 measures with Gini and income points, moved from 2000 to 2010 tracts; written."""
    long = measures_2009(Tables(spark, folder))
    path = write_parquet(long, run_dir(spark, "survey_2009_measures", out_dir))
    return read_back(spark, path, long)


def census_2000_measures(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """2000 census measures with Gini and income points, moved to 2010 tracts; written."""
    long = measures_2000(Tables(spark, folder))
    path = write_parquet(long, run_dir(spark, "census_2000_measures", out_dir))
    return read_back(spark, path, long)


def tract_crosswalk(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The 2000-to-2010 crosswalk with population and housing weights and zero-weight flags; written."""
    cw = crosswalk(Tables(spark, folder))
    path = write_parquet(cw, run_dir(spark, "tract_crosswalk", out_dir))
    return read_back(spark, path, cw)


def reapportion_population(spark: SparkSession, folder: str) -> DataFrame:
    """Year-2000 total population moved to 2010 tracts by population weight."""
    t = Tables(spark, folder)
    pop = measures_2000_on_2000_tracts(t).where(F.col("descriptor") == "total_pop")
    moved = xw.reapportion(pop, crosswalk(t), xw.POP_WEIGHT, "geoid", ["descriptor"], "total")
    return moved.select("geoid2010", F.col("total").alias("total_pop"))


def binned_gini(spark: SparkSession, folder: str) -> DataFrame:
    """Gini per 2000 tract from the 2009 survey's income bins, by the study's definition."""
    ineq = binned_inequality(measures_2009_on_2000_tracts(Tables(spark, folder)), ["geoid"])
    return ineq.select("geoid", "gini")


def binned_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """20th and 80th income points per 2000 tract from the 2009 survey, crossing cumulative income share."""
    ineq = binned_inequality(measures_2009_on_2000_tracts(Tables(spark, folder)), ["geoid"])
    return ineq.select("geoid", "perc_20", "perc_80")


def measure_change_significance(spark: SparkSession, folder: str, before: int = 2014, after: int = 2019) -> DataFrame:
    """Change of every tract measure between two survey years, and whether it exceeds its margin of error.

    A survey covers the five years up to its own, so the default years share none. Margins hold at the 90 percent level;
    median income is in 2019 dollars.
    """
    t = Tables(spark, folder)
    rows = ms.survey_rows(t.survey_estimates, (before, after)).withColumnRenamed("geoid", "geoid2010")
    totals = ms.rollup_with_margins(rows, ms.vintage_codes(dictionary(t), "acs"), ["geoid2010", "year"])
    return ms.change_between(totals, "geoid2010", before, after, {"med_hh_inc": PRICE_MULTIPLIERS})


def gini_error_range(spark: SparkSession, folder: str) -> DataFrame:
    """Gini per 2000 tract from the 2009 survey, with the range that the survey's margins of error allow."""
    t = Tables(spark, folder)
    totals = ms.rollup_with_margins(ms.survey_rows(t.survey_estimates, (2009,)), ms.vintage_codes(dictionary(t), "acs09"), ["geoid"])
    wanted = [*INCOME_BINS, "total_hh", "med_hh_inc"]
    wide = totals.where(F.col("descriptor").isin(wanted)).groupBy("geoid").agg(
        *[F.max(F.when(F.col("descriptor") == d, F.col(c))).alias(d + end) for c, end in (("total", ""), ("margin", "_moe")) for d in wanted])
    gini = inequality_from_wide(wide, ["geoid"], INCOME_BINS, "total_hh", "med_hh_inc").select("geoid", "gini")
    bins = wide.select("geoid", F.col("med_hh_inc").alias("median"), F.array(*INCOME_BINS).alias("counts"), F.array(*[f"{b}_moe" for b in INCOME_BINS]).alias("margins"))
    return error_range(bins.join(gini, "geoid"), "geoid")
