"""Jobs decoding the renter housing tables and computing the affordability indices.

One code path serves every vintage: the id layout, the rule merging the two
top income classes and the vacant-unit multiplicity are arguments; year is
a key of every aggregate, window and join, so all years run in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.functions.columns import strict_sum
from tractflow.operators import crosswalk as xw
from tractflow.operators import housing as hs
from tractflow.plans.measures import crosswalk
from tractflow.sources.tables import Tables
from tractflow.sources.writers import read_back, run_dir, write_parquet

INDEX_YEARS = tuple(range(2010, 2019))
FIRST_2010_TRACT_YEAR = 2010


def parse_housing_geoids(spark: SparkSession, folder: str) -> DataFrame:
    """Tract id, county and block group of each renter-occupied row in the study counties."""
    rows = hs.parse_housing_geoids(Tables(spark, folder).renter_occupied)
    return rows.select("geoid", "year", "tract_id", "county", "block_group")


def decode_occupied(spark: SparkSession, folder: str) -> DataFrame:
    """Renter-occupied units per tract, year, cost tier and income tier."""
    return hs.decode_occupied(Tables(spark, folder).renter_occupied)


def decode_vacant(spark: SparkSession, folder: str) -> DataFrame:
    """Vacant rental units per tract, year and cost tier, with the median margin of error."""
    return hs.decode_vacant(Tables(spark, folder).renter_vacant)


def reapportion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Year-2000 renter-occupied units per cost tier moved to 2010 tracts, each piece rounded."""
    t = Tables(spark, folder)
    rows = hs.parse_housing_geoids(t.renter_occupied.where(F.col("year") == 2000))
    per_cost = rows.groupBy("tract_id").agg(*[
        strict_sum(sum((F.col(hs.occupied_cell(c, i)) for i in range(1, 5)), F.col(hs.occupied_cell(c, 0))))
        .alias(f"cost{c}")
        for c in range(4)
    ])
    long = per_cost.select("tract_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("cost_tier"), F.col(f"cost{c}").alias("units")) for c in range(4)
    ])))
    return xw.reapportion_counts(long, crosswalk(t), ["units"], xw.UNITS_WEIGHT, "tract_id", ["cost_tier"])


def vacant_multiplicity(year: str = "year", from_year: int = 2009) -> Column:
    """How often vacant units enter supply: once before ``from_year``, on each of four income rows after."""
    return F.when(F.col(year) < from_year, F.lit(1)).otherwise(F.lit(4))


def tiers_for_years(t: Tables, years) -> DataFrame:
    """Supply and demand per tract, year and tier for the given years (tracts as the ids give them)."""
    occ = hs.decode_occupied(t.renter_occupied.where(F.col("year").isin(list(years))))
    vac = hs.decode_vacant(t.renter_vacant.where(F.col("year").isin(list(years))))
    return hs.tier_supply_demand(occ, vac, ["tract_id", "year"], vacant_multiplicity(), F.col("year") < 2009)


def tiers_on_2010_tracts(t: Tables, years) -> DataFrame:
    """Supply and demand per 2010 tract, year and tier: one decode for all years.

    Years before the first 2010-tract vintage sit on 2000 tracts and move by
    housing weight (each piece rounded); later years are already on 2010 tracts.
    """
    tiers = tiers_for_years(t, years)
    moved = xw.reapportion_counts(tiers.where(F.col("year") < FIRST_2010_TRACT_YEAR), crosswalk(t),
                                  ["supply", "demand"], xw.UNITS_WEIGHT, "tract_id", ["year", "tier"])
    native = tiers.where(F.col("year") >= FIRST_2010_TRACT_YEAR).withColumnRenamed("tract_id", "geoid2010")
    return moved.select("geoid2010", "year", "tier", "supply", "demand").unionByName(
        native.select("geoid2010", "year", "tier", "supply", "demand"))


def indices(tiers: DataFrame, ties: str = "all") -> tuple[DataFrame, DataFrame]:
    """(indices per tract-year and peak tier, citywide tier shares per year)."""
    shares = hs.regional_tier_shares(tiers, ["year"])
    return hs.affordability_indices(tiers, shares, ["geoid2010", "year"], ["year"], ties), shares


def affordability_all_years(t: Tables, ties: str = "all") -> DataFrame:
    """Affordability indices of 2000, 2009 and 2010-2018 on 2010 tracts (no 2019 index exists)."""
    return indices(tiers_on_2010_tracts(t, (2000, 2009, *INDEX_YEARS)), ties)[0]


def regional_tier_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Citywide renter household share per income tier and year (2000, 2009-2018)."""
    t = Tables(spark, folder)
    occ = hs.decode_occupied(t.renter_occupied.where(F.col("year").isin([2000, 2009, *INDEX_YEARS])))
    demand = occ.groupBy("tract_id", "year", F.col("income_tier").alias("tier")).agg(strict_sum("units").alias("demand"))
    shares = hs.regional_tier_shares(demand, ["year"])
    return shares.select("year", "ami", "existing_hh_cty", "prop_hh_cty")


def regional_affordability(spark: SparkSession, folder: str) -> DataFrame:
    """Local and citywide affordability per 2010 tract and year 2010-2018 at every tier tied at the peak."""
    out, _ = indices(tiers_on_2010_tracts(Tables(spark, folder), INDEX_YEARS))
    return out


def _write_indices(spark, folder, job, out_dir, years, shares_by_year=False):
    """Write the decoded tiers once, then the indices and the citywide shares made from them."""
    base = run_dir(spark, job, out_dir)
    tiers = tiers_on_2010_tracts(Tables(spark, folder), years)
    idx, shares = indices(read_back(spark, write_parquet(tiers, f"{base}/tiers"), tiers))
    result = idx.select("geoid2010", "rntafflcl", "rntaffcty", "year")
    write_parquet(result, f"{base}/affordability")
    write_parquet(shares.select("year", "ami", "existing_hh_cty", "prop_hh_cty"), f"{base}/tier_shares",
                  ["year"] if shares_by_year else None)
    return read_back(spark, f"{base}/affordability", result)


def affordability_2000(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Year-2000 affordability per 2010 tract, with the citywide tier shares as a side table."""
    return _write_indices(spark, folder, "affordability_2000", out_dir, (2000,))


def affordability_2009(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Year-2009 affordability per 2010 tract from 2000-tract housing tables moved by housing weight."""
    return _write_indices(spark, folder, "affordability_2009", out_dir, (2009,))


def affordability_2010_18(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Affordability per 2010 tract and year 2010-2018, with one citywide tier-shares table per year."""
    return _write_indices(spark, folder, "affordability_2010_18", out_dir, INDEX_YEARS, shares_by_year=True)


def affordability_panel(spark: SparkSession, folder: str, ties: str = "last") -> DataFrame:
    """Affordability of 2000, 2009 and 2010-2018 per 2010 tract, one row per tract and year.

    The tie rule is a parameter: ``"last"`` keeps the highest tier among
    those tied at the local index's peak, which is what the tract panel
    carries; ``"all"`` keeps every tied row as the yearly tables do.
    """
    out = affordability_all_years(Tables(spark, folder), ties)
    return out.select("geoid2010", "year", "tier", "rntafflcl", "rntaffcty")


def renter_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Renter households per 2010 tract, year 2009-2018 and income tier, with excluded units and margin of error."""
    t = Tables(spark, folder)
    values = ["existing_hh", "excluded_units", "moe"]
    rows = hs.renter_demand(t.renter_occupied.where(F.col("year").between(2009, max(INDEX_YEARS))))
    moved = xw.reapportion_counts(rows.where(F.col("year") < FIRST_2010_TRACT_YEAR), crosswalk(t), values,
                                  xw.UNITS_WEIGHT, "tract_id", ["year", "ami"])
    native = rows.where(F.col("year") >= FIRST_2010_TRACT_YEAR).withColumnRenamed("tract_id", "geoid2010")
    columns = ["geoid2010", "year", "ami", *values]
    return moved.select(*columns).unionByName(native.select(*columns))


def rental_stock_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rental homes per 2010 tract and rent tier in 2000 and 2018, moved to the new tracts without losing one."""
    t = Tables(spark, folder)
    years = F.col("year").isin(2000, 2018)
    stock = hs.rental_stock(t.renter_occupied.where(years), t.renter_vacant.where(years))
    old = stock.where("year = 2000").select("tract_id", "cost_tier", F.bround("units", 0).alias("units_2000"))
    moved = xw.apportion_whole(old, t.tract_links, "units_2000", ["cost_tier"], "tract_id")
    now = stock.where("year = 2018").select(F.col("tract_id").alias("geoid2010"), "cost_tier", F.col("units").alias("units_2018"))
    both = moved.withColumn("units_2018", F.lit(None).cast("double")).unionByName(now.withColumn("units_2000", F.lit(None).cast("double")))
    joined = both.groupBy("geoid2010", "cost_tier").agg(F.max("units_2000").alias("units_2000"), F.max("units_2018").alias("units_2018"))
    return joined.withColumn("change", F.col("units_2018") - F.col("units_2000"))
