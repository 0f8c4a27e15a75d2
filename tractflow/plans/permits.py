"""Jobs over building permits: cleaning, placement on tracts, activity tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.operators import effects as ef
from tractflow.operators import geo
from tractflow.operators import permits as pm
from tractflow.sources.tables import Tables
from tractflow.sources.writers import read_back, run_dir, write_parquet


def activity(t: Tables) -> DataFrame:
    return t.derived("activity", lambda: pm.permit_activity(pm.placed_permits(t.permit_filings, t.tract_zones),
                                                            t.unit_completions))


def design(t: Tables) -> DataFrame:
    zones = t.tract_zones.select(F.col("geoid").alias("geoid2010"), "gea")
    return ef.did_design(activity(t).join(zones, "geoid2010", "left"))


def yearly_means(t: Tables) -> DataFrame:
    rows = design(t).where(F.col("treatment").isNotNull())
    return ef.group_means(rows, ["year", "treatment"], {"alts_and_rnwls": "mean_alts", "new_const": "mean_new_const"})


def classify_permits(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct permits with a counted job class and a readable filing date."""
    return pm.classify_permits(Tables(spark, folder).permit_filings, "filing_status").select(
        "permit_id", "job_class", "filing_date", "year", "filing_status"
    )


def resolve_short_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Full 2010 tract ids of each permit's borough and short tract key, flagged when ambiguous."""
    t = Tables(spark, folder)
    return pm.resolve_short_keys(t.permit_filings, t.tract_zones)


def short_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Short tract keys naming more than one tract of a county."""
    return pm.short_key_collisions(Tables(spark, folder).tract_zones)


def completions_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Net new completed units per tract and year 2010-2019."""
    return pm.completions_by_year(Tables(spark, folder).unit_completions)


def permit_activity(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Permit activity per tract and filing year, written with the count table beside it.

    The placed permits are written once and both tables are aggregated from
    that written table, so the cleaning and the join run a single time.
    """
    t = Tables(spark, folder)
    base = run_dir(spark, "permit_activity", out_dir)
    placed = pm.placed_permits(t.permit_filings, t.tract_zones)
    write_parquet(placed, f"{base}/placed_permits")
    placed = read_back(spark, f"{base}/placed_permits", placed)
    act = pm.permit_activity(placed, t.unit_completions)
    write_parquet(act, f"{base}/activity")
    write_parquet(pm.permit_count_table(placed), f"{base}/count_table")
    return read_back(spark, f"{base}/activity", act)


def permit_count_table(spark: SparkSession, folder: str) -> DataFrame:
    """Permits per borough, tract, year, job class and filing status."""
    t = Tables(spark, folder)
    return pm.permit_count_table(pm.placed_permits(t.permit_filings, t.tract_zones))


def activity_year_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each tract's share of its year's new construction, demolitions and net new units."""
    shares = pm.year_shares(activity(Tables(spark, folder)),
                            {"new_const": "cnstprop", "demolitions": "demoprop", "net_new_units": "newhhprop"})
    return shares.select("geoid2010", "year", "cnstprop", "demoprop", "newhhprop")


def top_buildings_per_tract(spark: SparkSession, folder: str) -> DataFrame:
    """The building(s) with the most distinct permits in each tract, ties kept."""
    t = Tables(spark, folder)
    placed = pm.place_on_tracts(pm.cleaned_permits(t.permit_filings, "borough", "census_tract", "bin"), t.tract_zones)
    return pm.top_buildings(placed, t.tract_zones)


def issue_lags(t: Tables) -> DataFrame:
    return pm.issue_lags(pm.classify_permits(t.permit_filings, "issuance_date"))


def permit_issue_lag_histogram(spark: SparkSession, folder: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of filing-to-issuance days per job class."""
    return pm.equal_width_histogram(issue_lags(Tables(spark, folder)), "lag", "job_class", bins)


def approx_distinct_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buildings with permits per borough and filing year."""
    return pm.approx_distinct_buildings(pm.counted(pm.clean_permits(Tables(spark, folder).permit_filings)))


def approx_issue_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th-percentile filing-to-issuance days per job class."""
    return pm.approx_lag_quantiles(issue_lags(Tables(spark, folder)))


def late_permit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Permits loaded more than a year after filing, per filing year."""
    return pm.late_permits(Tables(spark, folder).permit_filings)


def permit_losses(spark: SparkSession, folder: str) -> DataFrame:
    """How many permits of each borough the study keeps, and why it loses the others."""
    t = Tables(spark, folder)
    return pm.permit_losses(t.permit_filings, t.tract_zones)


def parallel_trends(spark: SparkSession, folder: str) -> DataFrame:
    """New construction in zoned and other tracts relative to 2009, with a test of the gap in every year."""
    t = Tables(spark, folder)
    return pm.parallel_trends(t.permit_filings, t.tract_zones)


def did_design(spark: SparkSession, folder: str) -> DataFrame:
    """Difference-in-differences design columns on permit activity tract-years."""
    return design(Tables(spark, folder)).select(
        "geoid2010", "year", "gea", "period", "time", "treatment", "did", "time_c"
    )


def group_means_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean alterations and new construction by year and zone group."""
    return yearly_means(Tables(spark, folder))


def control_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of mean alterations from Pre to Post1 per zone group; the control row is the expectation."""
    return ef.control_growth(yearly_means(Tables(spark, folder)), "mean_alts", "treatment").select(
        F.col("treatment").cast("int").alias("treatment"), "pre", "post1", "growth"
    )


def zone_spillover(spark: SparkSession, folder: str) -> DataFrame:
    """Mean permit activity per year in zoned tracts, in those bordering them and farther away.

    Each permit tract-year counts once; tract-years without permits have no row and don't count as 0.
    """
    t = Tables(spark, folder)
    rings = geo.rings_around(t.tract_zones, F.col("gea").isin(1, 2)).withColumnRenamed("geoid", "geoid2010")
    return activity(t).join(rings, "geoid2010").groupBy("year", "ring").agg(
        F.count(F.lit(1)).alias("tract_years"), F.avg("new_const").alias("mean_new_const"),
        F.avg("demolitions").alias("mean_demolitions"), F.avg("alts_and_rnwls").alias("mean_alts"))
