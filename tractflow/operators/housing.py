"""Renter housing tables: decoding cost x income cells and the affordability indices.

Occupied renter units come as a wide row of cells ``t15c_estN`` with
N = 5 + 21*cost + 4*income (cost tier 0-3, income class 0-4); vacant units as
``t17b_estN`` with N = 3 + 5*bedrooms + cost. Income classes 3 and 4 both form
the top tier. The affordability index of a tract (after Goodman et al. 2018)
weighs, tier by tier, the share of units each income tier can afford by the
share of households in that tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractflow.functions.columns import county_of, in_list, ratio_or_zero, strict_median, strict_sum
from tractflow.functions.constants import STUDY_COUNTIES, TIERS


def tier_rank(c: str | Column = "tier", tiers: Sequence[str] = TIERS) -> Column:
    """Position of a tier in the declared order (0 for the lowest), NULL for unknown tiers."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(F.create_map(*[x for i, t in enumerate(tiers) for x in (F.lit(t), F.lit(i))]), c)


def occupied_cell(cost: int, income: int) -> str:
    return f"t15c_est{5 + 21 * cost + 4 * income}"


def occupied_moe(cost: int, income: int) -> str:
    return f"t15c_moe{5 + 21 * cost + 4 * income}"


def vacant_cell(bedrooms: int, cost: int, kind: str = "est") -> str:
    return f"t17b_{kind}{3 + 5 * bedrooms + cost}"


def tract_of_housing_id(geoid: str | Column = "geoid", year: str | Column = "year",
                        block_group_year: int = 2000) -> Column:
    """Tract id from the three housing id layouts.

    In ``block_group_year`` rows the id is a block-group id: the tract is its
    first 11 characters. Other rows carry a 7-character prefix before the
    state, county and tract: the tract is characters 8-18.
    """
    g, y = F.col(geoid) if isinstance(geoid, str) else geoid, F.col(year) if isinstance(year, str) else year
    return F.when(y == block_group_year, F.substring(g, 1, 11)).otherwise(F.substring(g, 8, 11))


def parse_housing_geoids(df: DataFrame, counties: Sequence[str] = STUDY_COUNTIES,
                         block_group_year: int = 2000) -> DataFrame:
    """Add tract_id, county and block_group to housing rows and keep study counties.

    Rows equal in (geoid, year) are copies of one record and are kept once:
    a hash de-duplication whose map-side partial step collapses copies
    before the shuffle, so even a very large group of copies costs one row.
    """
    tract = tract_of_housing_id("geoid", "year", block_group_year)
    out = df.dropDuplicates(["geoid", "year"]).select(
        "*",
        tract.alias("tract_id"),
        F.when(F.col("year") == block_group_year, F.substring("geoid", 12, 1)).alias("block_group"),
    ).withColumn("county", county_of("tract_id"))
    return out.where(in_list("county", counties))


def _null_if_any_null_max(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a, b))


def decode_occupied(
    occupied: DataFrame,
    counties: Sequence[str] = STUDY_COUNTIES,
    merge: str = "by_year",
    max_from_year: int = 2009,
    block_group_year: int = 2000,
) -> DataFrame:
    """Units per (tract_id, year, cost_tier, income_tier), NULL if a contributing cell is NULL.

    Block groups are summed per tract. The two top income classes are summed
    before ``max_from_year`` and their maximum is taken from then on
    (``merge="by_year"``, the study's rule); ``merge="sum"`` sums them always.
    One aggregate per tract-year, then one row per cell via ``inline``.
    """
    rows = parse_housing_geoids(occupied, counties, block_group_year)
    sums = rows.groupBy("tract_id", "year").agg(
        *[strict_sum(occupied_cell(c, i)).alias(f"c{c}i{i}") for c in range(4) for i in range(5)]
    )
    cells = []
    for c in range(4):
        for t in range(4):
            if t < 3:
                v = F.col(f"c{c}i{t}")
            else:
                a, b = F.col(f"c{c}i3"), F.col(f"c{c}i4")
                if merge == "sum":
                    v = a + b
                elif merge == "by_year":
                    v = F.when(F.col("year") < max_from_year, a + b).otherwise(_null_if_any_null_max(a, b))
                else:
                    raise ValueError(f"unknown merge rule {merge!r}")
            cells.append(F.struct(F.lit(TIERS[c]).alias("cost_tier"), F.lit(TIERS[t]).alias("income_tier"),
                                  v.alias("units")))
    return sums.select("tract_id", "year", F.inline(F.array(*cells)))


def decode_vacant(vacant: DataFrame, counties: Sequence[str] = STUDY_COUNTIES,
                  block_group_year: int = 2000) -> DataFrame:
    """Vacant units per (tract_id, year, cost_tier) with the median bedroom margin of error.

    ``vacant`` sums bedrooms and block groups; ``moe_median`` is the exact
    median of the bedroom margins. Both are NULL when an input is NULL.
    """
    rows = parse_housing_geoids(vacant, counties, block_group_year)
    cells = [
        F.struct(
            F.lit(TIERS[c]).alias("cost_tier"),
            F.col(vacant_cell(b, c, "est")).alias("est"),
            F.col(vacant_cell(b, c, "moe")).alias("moe"),
        )
        for b in range(4)
        for c in range(4)
    ]
    long = rows.select("tract_id", "year", F.inline(F.array(*cells)))
    return long.groupBy("tract_id", "year", "cost_tier").agg(
        strict_sum("est").alias("vacant"), strict_median("moe").alias("moe_median")
    )


def tier_supply_demand(
    occupied_cells: DataFrame,
    vacant_tiers: DataFrame,
    keys: Sequence[str] = ("tract_id", "year"),
    vacant_rows: int | Column = 4,
    strict_supply: bool | Column = False,
) -> DataFrame:
    """Supply per cost tier and demand per income tier, one row per key and tier.

    ``supply`` = occupied units at the cost tier + ``vacant_rows`` x vacant
    units at that cost tier: the study adds vacant units to each of the four
    income rows from 2009 on (``vacant_rows=4``) and once in 2000
    (``vacant_rows=1``); a Column gives the multiplicity per row.
    ``demand`` = occupied units at the income tier, 0 if a contributing cell is
    NULL, as in ``renter_demand``. ``supply`` skips NULL cells, unless
    ``strict_supply`` makes it 0 as well when an occupied cell is NULL.
    """
    keys = list(keys)
    supply = occupied_cells.groupBy(*keys, F.col("cost_tier").alias("tier")).agg(
        F.sum("units").alias("occ"), (F.count("units") < F.count("*")).alias("gap"))
    demand = occupied_cells.groupBy(*keys, F.col("income_tier").alias("tier")).agg(strict_sum("units").alias("demand"))
    filled = F.coalesce(F.col("occ"), F.lit(0.0)) + vacant_rows * F.coalesce(F.col("vacant"), F.lit(0.0))
    strict = F.lit(strict_supply) if isinstance(strict_supply, bool) else strict_supply
    vac = vacant_tiers.select(*keys, F.col("cost_tier").alias("tier"), "vacant")
    return (
        demand.join(supply, keys + ["tier"], "full")
        .join(vac, keys + ["tier"], "left")
        .select(
            *keys,
            "tier",
            F.when(strict & F.col("gap"), 0.0).otherwise(filled).alias("supply"),
            F.coalesce(F.col("demand"), F.lit(0.0)).alias("demand"),
        )
    )


def regional_tier_shares(tiers: DataFrame, region_keys: Sequence[str] = ("year",)) -> DataFrame:
    """Citywide households per income tier and their share of the region's total.

    The result is one row per region key and tier (a handful of rows), so it
    is safe to broadcast back onto the tract rows.
    """
    region_keys = list(region_keys)
    per_tier = tiers.groupBy(*region_keys, F.col("tier").alias("ami")).agg(
        F.coalesce(F.sum("demand"), F.lit(0.0)).alias("existing_hh_cty")
    )
    region = Window.partitionBy(*region_keys) if region_keys else Window.partitionBy()
    return per_tier.withColumn("prop_hh_cty", ratio_or_zero("existing_hh_cty", F.sum("existing_hh_cty").over(region)))


def affordability_indices(
    tiers: DataFrame,
    shares: DataFrame,
    keys: Sequence[str] = ("geoid2010", "year"),
    region_keys: Sequence[str] = ("year",),
    ties: str = "all",
) -> DataFrame:
    """Local and citywide running affordability indices, at the tier where the local one peaks.

    A_t = sum_{s<=t} U_s / sum U; L_t = sum_{s<=t} (E_s / sum E) A_s;
    R_t = sum_{s<=t} (K_s / sum K) A_s, with K the region's demand. Undefined
    ratios count 0. Rows where L_t equals its maximum are kept, every tie
    (``ties="all"``, the study's rule) or only the highest tier (``ties="last"``).
    """
    keys = list(keys)
    region_keys = list(region_keys)
    rank = tier_rank("tier")
    share = F.broadcast(shares.select(*region_keys, F.col("ami").alias("tier"), "prop_hh_cty"))
    df = tiers.join(share, region_keys + ["tier"], "left").withColumn("_rank", rank)
    whole = Window.partitionBy(*keys)
    run = whole.orderBy("_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Three stages, since a window's input cannot itself be a window over the same rows.
    df = df.withColumns({"_u": ratio_or_zero("supply", F.sum("supply").over(whole)),
                         "_hh": ratio_or_zero("demand", F.sum("demand").over(whole))})
    df = df.withColumn("_a", F.sum("_u").over(run))
    df = df.withColumns({"rntafflcl": F.sum(F.col("_hh") * F.col("_a")).over(run),
                         "rntaffcty": F.sum(F.coalesce(F.col("prop_hh_cty"), F.lit(0.0)) * F.col("_a")).over(run)})
    df = df.withColumn("_top", F.max("rntafflcl").over(whole)).where(F.col("rntafflcl") == F.col("_top"))
    if ties == "last":
        df = df.withColumn("_last", F.max("_rank").over(whole)).where(F.col("_rank") == F.col("_last"))
    elif ties != "all":
        raise ValueError(f"unknown ties rule {ties!r}")
    return df.select(*keys, "tier", "rntafflcl", "rntaffcty")


def renter_demand(occupied: DataFrame) -> DataFrame:
    """Renter households per tract, year and income tier, with excluded units and the median margin of error.

    The two top income classes form one tier by their larger value. A value
    with a NULL among its cells is 0. Each row holds one tract and year, so
    this is a projection.
    """
    def by_cost(cell, tier: int) -> list[Column]:
        if tier < 3:
            return [F.col(cell(c, tier)) for c in range(4)]
        return [_null_if_any_null_max(F.col(cell(c, 3)), F.col(cell(c, 4))) for c in range(4)]

    tiers = []
    for i, name in enumerate(TIERS):
        units, margins = by_cost(occupied_cell, i), by_cost(occupied_moe, i)
        ordered = F.sort_array(F.array(*margins))
        median = F.when(~F.exists(ordered, lambda x: x.isNull()), (ordered[1] + ordered[2]) / 2)
        tiers.append(F.struct(
            F.lit(name).alias("ami"),
            F.coalesce(units[0] + units[1] + units[2] + units[3], F.lit(0.0)).alias("existing_hh"),
            F.coalesce("t15c_est2", F.lit(0.0)).alias("excluded_units"),
            F.coalesce(median, F.lit(0.0)).alias("moe")))
    return parse_housing_geoids(occupied).select("tract_id", "year", F.inline(F.array(*tiers)))


def rental_stock(occupied: DataFrame, vacant: DataFrame) -> DataFrame:
    """Rental homes, occupied or vacant, per tract, year and cost tier: (tract_id, year, cost_tier, units).

    Every cell counts once and NULL as 0. A tract has rows if either table has one.
    """
    def homes(rows: DataFrame, cells: list[list[str]]) -> DataFrame:
        sums = [sum((F.coalesce(c, F.lit(0.0)) for c in of_tier), F.lit(0.0)) for of_tier in cells]
        tiers = [F.struct(F.lit(name).alias("cost_tier"), x.alias("units")) for name, x in zip(TIERS, sums)]
        return parse_housing_geoids(rows).select("tract_id", "year", F.inline(F.array(*tiers)))

    lived_in = homes(occupied, [[occupied_cell(cost, income) for income in range(5)] for cost in range(4)])
    empty = homes(vacant, [[vacant_cell(bedrooms, cost) for bedrooms in range(4)] for cost in range(4)])
    return lived_in.unionByName(empty).groupBy("tract_id", "year", "cost_tier").agg(F.sum("units").alias("units"))
