"""Variable dictionaries and the roll-up of coded extracts into named measures.

A census or survey extract arrives long: one row per area, variable code and
value. The variable dictionary maps each code of each vintage to a named
descriptor; several codes may share a descriptor and are then summed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractflow.functions.columns import blank_to_null, county_of, in_list, pad_code, strict_sum
from tractflow.functions.constants import MOE_SENTINEL, STUDY_COUNTIES

# Vintages of the dictionary: (name, table column, variable column or None for decennial codes).
VINTAGES = (
    ("acs", "table_acs", "variable_acs"),
    ("acs09", "table_acs_09", "variable_acs_09"),
    ("dec2000", "table_dec2000", None),
)


def variable_dictionary(codes: DataFrame) -> DataFrame:
    """One row per dictionary row and vintage that has a code.

    Survey codes are ``table + '_' + variable`` with the variable trimmed and
    zero-padded to three digits (never truncated); decennial codes are the
    table code as given, with the summary file as ``sumfile``. Rows with a
    blank descriptor or a missing part are left out. Built with one scan.
    """
    entries = []
    for vintage, table_col, var_col in VINTAGES:
        if var_col is None:
            code = F.when(F.col("summary_file2000").isNotNull(), F.col(table_col))
            sumfile = F.col("summary_file2000")
        else:
            code = F.concat(F.col(table_col), F.lit("_"), pad_code(var_col))
            sumfile = F.lit(None).cast("string")
        entries.append(F.struct(F.lit(vintage).alias("vintage"), code.alias("code"), sumfile.alias("sumfile")))
    return (
        codes.where(blank_to_null("descriptor").isNotNull())
        .select("descriptor", F.inline(F.array(*entries)))
        .where(F.col("code").isNotNull())
        .select("vintage", "descriptor", "code", "sumfile")
    )


def vintage_codes(dictionary: DataFrame, vintage: str) -> DataFrame:
    """Distinct (descriptor, code, sumfile) of one vintage; a small dimension."""
    return dictionary.where(F.col("vintage") == vintage).select("descriptor", "code", "sumfile").distinct()


def study_rows(df: DataFrame, geoid: str = "geoid", counties: Sequence[str] = STUDY_COUNTIES) -> DataFrame:
    """Rows whose area id lies in one of the study counties."""
    return df.where(in_list(county_of(geoid), counties))


def rollup_measures(
    obs: DataFrame,
    codes: DataFrame,
    keys: Sequence[str],
    value: str,
    match: Sequence[tuple[str, str]] = (("variable", "code"),),
) -> DataFrame:
    """Sum coded observations into named measures per key.

    ``codes`` is a vintage's (descriptor, code, ...) list; it is bounded by the
    dictionary, so it is broadcast. Observations whose code matches no entry
    are dropped. The total is NULL when any matching value is NULL.
    """
    cond = None
    for obs_col, code_col in match:
        c = obs[obs_col] == codes[code_col]
        cond = c if cond is None else cond & c
    joined = obs.join(F.broadcast(codes), cond, "inner")
    return joined.groupBy(*keys, "descriptor").agg(strict_sum(value).alias("total"))


def rescale_measure(long: DataFrame, factors: dict[str, float]) -> DataFrame:
    """Divide selected descriptors by a factor in a long measure table (``migrant / 5``)."""
    total = F.col("total")
    expr = None
    for descriptor, factor in factors.items():
        cond = F.col("descriptor") == descriptor
        expr = F.when(cond, total / factor) if expr is None else expr.when(cond, total / factor)
    return long.withColumn("total", expr.otherwise(total) if expr is not None else total)


def survey_rows(estimates: DataFrame, years: Sequence[int], counties: Sequence[str] = STUDY_COUNTIES) -> DataFrame:
    """Survey estimates of the given years in the study counties, repeated rows once.

    De-duplication hashes on every column after map-side partial
    de-duplication, so neither a tract with many rows nor a row repeated
    many times lands in one task.
    """
    rows = estimates.where(F.col("year").isin(list(years)))
    rows = study_rows(rows, "geoid", counties)
    return rows.dropDuplicates()


def validate_survey(
    estimates: DataFrame,
    dictionary: DataFrame,
    counties: Sequence[str] = STUDY_COUNTIES,
    first_acs_year: int = 2010,
) -> DataFrame:
    """Tag each distinct survey row as clean or quarantined, with the reason.

    A row is quarantined when its county is outside the study or its code is
    no code of its year's vintage (``acs09`` before ``first_acs_year``, else
    ``acs``). The margin sentinel becomes NULL. ``name`` is dropped.
    """
    codes = (
        dictionary.where(F.col("vintage").isin("acs", "acs09"))
        .select("vintage", F.col("code").alias("_code"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    rows = estimates.dropDuplicates().select("geoid", "variable", "estimate", "moe", "year")
    rows = rows.withColumn("_vintage", F.when(F.col("year") < first_acs_year, "acs09").otherwise("acs"))
    joined = rows.join(
        F.broadcast(codes),
        (rows["_vintage"] == codes["vintage"]) & (rows["variable"] == codes["_code"]),
        "left",
    )
    reason = (
        F.when(~in_list(county_of("geoid"), counties), F.lit("county outside the study"))
        .when(F.col("_known").isNull(), F.lit("unknown code"))
    )
    return joined.select(
        "geoid",
        "variable",
        "estimate",
        F.when(F.col("moe") != MOE_SENTINEL, F.col("moe")).alias("moe"),
        "year",
        reason.alias("reason"),
    )


def rollup_with_margins(obs: DataFrame, codes: DataFrame, keys: Sequence[str], sentinel: float = MOE_SENTINEL) -> DataFrame:
    """Like ``rollup_measures`` for survey estimates, with the margin of error of each total.

    The margin of a sum is the square root of the summed squares, NULL when any part has none; ``sentinel`` marks a
    margin that could not be computed.
    """
    margin = F.when(F.col("moe") != sentinel, F.col("moe"))
    joined = obs.join(F.broadcast(codes), obs["variable"] == codes["code"])
    return joined.groupBy(*keys, "descriptor").agg(
        strict_sum("estimate").alias("total"), F.sqrt(strict_sum(margin * margin)).alias("margin"))


def change_between(totals: DataFrame, key: str, before: int, after: int, factors: Mapping[str, Mapping[int, float]]) -> DataFrame:
    """How each measure changed between two years, and whether by more than the margin of error of the difference.

    ``totals`` has (key, descriptor, year, total, margin). ``factors`` gives multipliers by year for measures in prices.
    Only measures with rows in both years appear. Both years of a measure meet in one aggregate, without a self-join.
    """
    factor = F.lit(1.0)
    for name, by_year in factors.items():
        for year in (before, after):
            factor = F.when((F.col("descriptor") == name) & (F.col("year") == year), by_year[year]).otherwise(factor)

    def of(column: str, year: int):
        return F.max(F.when(F.col("year") == year, F.col(column) * factor))

    wide = totals.where(F.col("year").isin(before, after)).groupBy(key, "descriptor").agg(
        F.countDistinct("year").alias("_years"), *[of(c, y).alias(f"{c}_{y}") for c in ("total", "margin") for y in (before, after)])
    change, moe = F.col(f"total_{after}") - F.col(f"total_{before}"), F.hypot(f"margin_{before}", f"margin_{after}")
    return wide.where("_years = 2").select(
        key, "descriptor", f"total_{before}", f"total_{after}", change.alias("change"), moe.alias("change_moe"),
        (F.abs(change) > moe).alias("significant"))
