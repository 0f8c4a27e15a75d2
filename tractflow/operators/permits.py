"""Building permits: cleaning, placing on tracts and activity counts.

Permit filings are the largest input and the only skewed one: a single tract
can hold a large share of all filings, and a few buildings in it most of
those. Every step is therefore a map-side operation, a join against the
tract list (bounded by the number of tracts and broadcast once its row
count is checked), or an aggregate with partial aggregation
before the shuffle. Nothing collects a tract's permits into one task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractflow.functions.columns import (
    county_of,
    job_class,
    normalise_borough,
    parse_date,
    permit_short_key,
    ratio,
    tract_short_key,
    upper_trim,
)
from tractflow.functions.constants import BOROUGH_COUNTY, PANEL_YEARS
from tractflow.operators.joins import broadcast_if_bounded


def cleaned_permits(permits: DataFrame, *columns: str) -> DataFrame:
    """Cleaned permits, one row per permit_id, with all cleaned columns or only the named ones.

    Repeated rows of a permit are identical copies, so a plain ``distinct``
    over the cleaned columns removes them: a hash aggregate on all columns
    with map-side partial de-duplication, instead of keeping the first row
    per key (which needs a sort-based aggregate over string buffers). Every
    column is part of the shuffle, so callers name those they need. The long
    free-text columns are never read.
    """
    cleaned = clean_permits(permits)
    return (cleaned.select("permit_id", *columns) if columns else cleaned).distinct()


def clean_permits(permits: DataFrame, date_col: str = "filing_date") -> DataFrame:
    """Normalise borough, job type and filing status; parse the dates; add the job class.

    The result keeps every permit row; callers filter on ``job_class`` or
    ``filing_date`` as their rule requires.
    """
    return permits.select(
        "permit_id",
        normalise_borough("borough").alias("borough"),
        "census_tract",
        "bin",
        upper_trim("job_type").alias("job_type"),
        job_class("job_type").alias("job_class"),
        upper_trim("filing_status").alias("filing_status"),
        parse_date(date_col).alias("filing_date"),
        parse_date("issuance_date").alias("issuance_date"),
        "loaded_at",
    )


def counted(cleaned: DataFrame) -> DataFrame:
    """Cleaned permits with a counted job class and a readable filing date, with its year."""
    return cleaned.where(F.col("job_class").isNotNull() & F.col("filing_date").isNotNull()).withColumn(
        "year", F.year("filing_date")
    )


def classify_permits(permits: DataFrame, *columns: str) -> DataFrame:
    """Distinct counted permits, with all cleaned columns or only job_class, filing_date and the named ones."""
    return counted(cleaned_permits(permits, *(("job_class", "filing_date", *columns) if columns else ())))


def tract_keys(zones: DataFrame, borough_county: Mapping[str, str] = BOROUGH_COUNTY) -> DataFrame:
    """Tract list keyed by (county, short key), for placing permits on tracts."""
    return zones.select(
        F.col("geoid").alias("geoid2010"),
        county_of("geoid").alias("county"),
        tract_short_key("geoid").alias("short_key"),
    )


def short_key_collisions(zones: DataFrame) -> DataFrame:
    """Short keys that name more than one tract within a county, with the tracts' sorted ids."""
    keys = tract_keys(zones)
    return (
        keys.groupBy("county", "short_key")
        .agg(F.count(F.lit(1)).alias("tracts"), F.sort_array(F.collect_list("geoid2010")).alias("geoids"))
        .where(F.col("tracts") >= 2)
    )


def _with_tract_key(permits: DataFrame, borough_county: Mapping[str, str] = BOROUGH_COUNTY) -> DataFrame:
    county_map = F.create_map(*[F.lit(x) for kv in borough_county.items() for x in kv])
    return permits.withColumns({
        "_county": F.try_element_at(county_map, F.col("borough")),
        "_short": permit_short_key("census_tract"),
    })


def place_on_tracts(
    permits: DataFrame,
    zones: DataFrame,
    borough_county: Mapping[str, str] = BOROUGH_COUNTY,
    ambiguous: str = "keep",
) -> DataFrame:
    """Join cleaned permits to every tract their borough and short key name.

    A short key that names two tracts places the permit in both
    (``ambiguous="keep"``, the study's rule); ``"drop"`` removes such permits.
    Adds ``geoid2010`` and ``ambiguous``. Unmatched permits are dropped.
    The tract side is broadcast once the tract table's row count proves it
    small, so the permit side is never shuffled for the join and a tract
    holding a large share of all permits costs no single task more.
    """
    keyed = _with_tract_key(permits, borough_county)
    tracts = tract_keys(zones, borough_county)
    matches = tracts.groupBy("county", "short_key").agg(F.count(F.lit(1)).alias("_matches"))
    tracts = broadcast_if_bounded(tracts.join(matches, ["county", "short_key"]), bound=zones)
    placed = keyed.join(
        tracts, (keyed["_county"] == tracts["county"]) & (keyed["_short"] == tracts["short_key"]), "inner"
    ).withColumn("ambiguous", F.col("_matches") > 1)
    if ambiguous == "drop":
        placed = placed.where(~F.col("ambiguous"))
    elif ambiguous != "keep":
        raise ValueError(f"unknown ambiguous rule {ambiguous!r}")
    return placed.drop("_county", "_short", "county", "short_key", "_matches")


def resolve_short_keys(permits: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct (permit_id, geoid2010) of every permit placed on a tract, flagged when ambiguous."""
    # Permits are distinct and tract ids unique per key, so each (permit, tract) pair occurs once.
    cleaned = cleaned_permits(permits, "borough", "census_tract")
    return place_on_tracts(cleaned, zones).select("permit_id", "geoid2010", "ambiguous")


def placed_permits(permits: DataFrame, zones: DataFrame, years: Sequence[int] = PANEL_YEARS) -> DataFrame:
    """Classified permits of the panel's filing years, placed on their tracts."""
    classified = classify_permits(permits, "borough", "census_tract", "filing_status")
    return place_on_tracts(classified.where(F.col("year").isin(list(years))), zones)


def permit_losses(permits: DataFrame, zones: DataFrame, years: Sequence[int] = PANEL_YEARS) -> DataFrame:
    """Permits per borough and fate, with their share of the borough's permits.

    A permit's fate is the first reason to leave it out: no_tract,
    no_job_class, no_date or other_year; the rest are kept. A permit whose
    short key names two tracts counts once.
    """
    keyed = _with_tract_key(cleaned_permits(permits, "borough", "census_tract", "job_class", "filing_date"))
    tracts = tract_keys(zones).select(F.col("county").alias("_county"), F.col("short_key").alias("_short")).distinct()
    tracts = broadcast_if_bounded(tracts.withColumn("_found", F.lit(True)), bound=zones)
    fate = (F.when(F.col("_found").isNull(), "no_tract")
            .when(F.col("job_class").isNull(), "no_job_class")
            .when(F.col("filing_date").isNull(), "no_date")
            .when(~F.year("filing_date").isin(list(years)), "other_year")
            .otherwise("kept"))
    counts = keyed.join(tracts, ["_county", "_short"], "left").groupBy("borough", fate.alias("fate")).agg(
        F.count(F.lit(1)).alias("permits"))
    return counts.withColumn("share", F.col("permits") / F.sum("permits").over(Window.partitionBy("borough")))


def parallel_trends(permits: DataFrame, zones: DataFrame, years: Sequence[int] = tuple(range(2000, 2020)),
                    base: int = 2009, treated: Sequence[int] = (1, 2)) -> DataFrame:
    """Change of new construction since ``base`` in treated and other tracts, and whether the two differ.

    Tract-years without new buildings count 0. ``gap`` is the difference of
    the groups' mean changes; its standard error treats the groups as
    independent samples, and the p-value is two-sided from the normal
    distribution. Each tract's years are counted side by side in one row.
    """
    new = classify_permits(permits, "borough", "census_tract", "filing_status").where(
        (F.col("job_class") == "new_building") & (F.col("filing_status") == "INITIAL") & F.col("year").isin(list(years)))
    per_tract = place_on_tracts(new, zones).groupBy("geoid2010").agg(
        *[F.count_if(F.col("year") == y).alias(f"n{y}") for y in years])
    group = F.coalesce(F.col("gea").isin(list(treated)), F.lit(False))
    tracts = zones.select(F.col("geoid").alias("geoid2010"), group.alias("treated")).join(per_tract, "geoid2010", "left")
    tracts = tracts.fillna(0, [f"n{y}" for y in years])
    changes = tracts.select("treated", F.inline(F.array(*[
        F.struct(F.lit(y).alias("year"), (F.col(f"n{y}") - F.col(f"n{base}")).alias("change"))
        for y in years if y != base])))
    inside, outside = F.when(F.col("treated"), F.col("change")), F.when(~F.col("treated"), F.col("change"))
    means = changes.groupBy("year").agg(
        F.avg(inside).alias("treated_change"), F.avg(outside).alias("control_change"),
        *[F.when(F.count(x) > 1, F.var_samp(x) / F.count(x)).alias(name) for x, name in ((inside, "_vt"), (outside, "_vc"))])

    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)))

    tested = means.withColumns({
        "gap": F.col("treated_change") - F.col("control_change"), "std_err": F.sqrt(F.col("_vt") + F.col("_vc"))})
    z = F.try_divide(F.col("gap"), F.col("std_err"))
    return tested.select("year", "treated_change", "control_change", "gap", "std_err",
                         F.when(z.isNotNull(), two_sided(z)).alias("p_value"))


def event_activity(placed: DataFrame, complete: bool = False) -> DataFrame:
    """New construction, demolitions and alterations-or-renewals per tract and filing year.

    ``new_const`` counts new buildings first filed (INITIAL); ``demolitions``
    every demolition; ``alts_and_rnwls`` every alteration or renewal, so a
    renewed demolition counts twice. Tract-years without permits have no row.
    """
    status = F.col("filing_status")
    cls = F.col("job_class")
    return placed.groupBy("geoid2010", "year").agg(
        F.count(F.when((cls == "new_building") & (status == "INITIAL"), 1)).alias("new_const"),
        F.count(F.when(cls == "demolition", 1)).alias("demolitions"),
        F.count(F.when(cls.isin("major_alteration", "minor_alteration") | (status == "RENEWAL"), 1))
        .alias("alts_and_rnwls"),
    )


def permit_count_table(placed: DataFrame) -> DataFrame:
    """Permits per borough, tract, year, job class and filing status (NULL status its own value).

    Placed rows are distinct per (permit, tract) and a permit has one of each
    attribute, so a row count equals the count of distinct permits.
    """
    return placed.groupBy("borough", "geoid2010", "year", "job_class", "filing_status").agg(
        F.count(F.lit(1)).alias("permits")
    )


def unpivot_years(wide: DataFrame, key: str, prefix: str, years: Sequence[int], key_as: str, value_as: str
                  ) -> DataFrame:
    """Turn ``<prefix>YYYY`` columns into (key, year, value) rows; other columns are left out."""
    cells = [F.struct(F.lit(y).alias("year"), F.col(f"{prefix}{y}").alias(value_as)) for y in years]
    return wide.select(F.col(key).alias(key_as), F.inline(F.array(*cells)))


def completions_by_year(completions: DataFrame, years: Sequence[int] = tuple(range(2010, 2020))) -> DataFrame:
    """Net new units per tract and year 2010-2019; the ``comp2010ap`` column is not a year."""
    return unpivot_years(completions, "centract10", "comp", years, "geoid2010", "net_new_units")


def permit_activity(placed: DataFrame, completions: DataFrame) -> DataFrame:
    """Activity counts per tract and filing year with the year's completed units attached."""
    activity = event_activity(placed)
    return activity.join(completions_by_year(completions), ["geoid2010", "year"], "left").select(
        "geoid2010", "year", "new_const", "demolitions", "alts_and_rnwls", "net_new_units"
    )


def year_shares(activity: DataFrame, cols: Mapping[str, str], by: Sequence[str] = ("year",)) -> DataFrame:
    """Each row's share of its year's total of each column (NULLs skipped in the totals).

    The yearly totals are one small aggregate broadcast back, instead of a
    window partitioned by year, which would put a whole year in one task.
    """
    by = list(by)
    totals = activity.groupBy(*by).agg(*[F.sum(c).alias(f"_total_{c}") for c in cols])
    joined = activity.join(F.broadcast(totals), by, "left")
    return joined.select(
        *activity.columns,
        *[ratio(F.col(c), F.col(f"_total_{c}")).alias(out) for c, out in cols.items()],
    )


def top_buildings(placed: DataFrame, tracts: DataFrame | None = None) -> DataFrame:
    """Per tract, every building whose count of distinct permits equals the tract's maximum.

    The per-tract maxima are one row per tract; with ``tracts`` (the table the
    permits were placed on, an upper bound on that count) they are broadcast
    once its row count is checked, so the per-building counts are joined
    where they were aggregated and a tract with very many buildings is not
    gathered into one task.
    """
    per_bin = placed.groupBy("geoid2010", "bin").agg(F.count(F.lit(1)).alias("filings"))
    best = per_bin.groupBy("geoid2010").agg(F.max("filings").alias("_best"))
    if tracts is not None:
        best = broadcast_if_bounded(best, bound=tracts)
    return per_bin.join(best, "geoid2010").where(F.col("filings") == F.col("_best")).drop("_best")


def issue_lags(classified: DataFrame) -> DataFrame:
    """Days from filing to issuance of classified permits with both dates."""
    return classified.where(F.col("issuance_date").isNotNull()).select(
        "job_class", F.datediff("issuance_date", "filing_date").cast("double").alias("lag")
    )


def equal_width_histogram(values: DataFrame, value: str, group: str, bins: int = 30) -> DataFrame:
    """Histogram with ``bins`` equal-width bins centred on multiples of the width, closed on the right.

    The width is (max - min) / (bins - 1) over all groups; bin b holds values
    with ceil(v / w - 0.5) = b. The range is one global aggregate row, joined
    back by a constant key, so no task holds more than its own partition.
    """
    rng = values.agg(((F.max(value) - F.min(value)) / (bins - 1)).alias("_w")).withColumn("_k", F.lit(1))
    binned = values.withColumn("_k", F.lit(1)).join(F.broadcast(rng), "_k").withColumn(
        "bin", F.ceil(F.try_divide(F.col(value), F.col("_w")) - 0.5).cast("int")
    )
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("count"), F.first("_w").alias("_w"))
    totals = counts.groupBy(group).agg(F.sum("count").alias("_n"))
    return counts.join(F.broadcast(totals), group).select(
        group, "bin", (F.col("bin") * F.col("_w")).alias("center"), "count",
        (F.col("count") / F.col("_n")).alias("share"),
    )


def late_permits(permits: DataFrame, days: int = 365) -> DataFrame:
    """Per filing year: permits with a readable filing date, those loaded more than ``days`` later, their share."""
    cleaned = cleaned_permits(permits, "filing_date", "loaded_at").where(F.col("filing_date").isNotNull())
    deadline = F.date_add("filing_date", days).cast("timestamp_ntz")
    late = F.col("loaded_at") > deadline
    return (
        cleaned.groupBy(F.year("filing_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("permits"), F.count(F.when(late, 1)).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("permits"))
    )


def approx_distinct_buildings(classified: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct buildings per borough and filing year; repeated permits change nothing."""
    return classified.groupBy("borough", "year").agg(F.approx_count_distinct("bin", rsd).alias("buildings"))


def approx_lag_quantiles(lags: DataFrame, probs: Sequence[float] = (0.5, 0.9), accuracy: int = 10000
                         ) -> DataFrame:
    """Approximate lag quantiles per job class; rank error at most 1 / ``accuracy`` of the rows."""
    q = F.percentile_approx("lag", list(probs), accuracy)
    names = [f"p{int(round(p * 100))}" for p in probs]
    return lags.groupBy("job_class").agg(q.alias("_q")).select(
        "job_class", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )
