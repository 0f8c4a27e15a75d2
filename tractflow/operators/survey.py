"""Two-wave store employment survey: parsing raw lines, typing, stacking waves.

Each raw line holds 46 numeric tokens separated by runs of spaces, ``.``
marking a missing value. Splitting, typing and the wave stack are
projections over the lines, so the survey scales with the number of stores.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.functions.columns import first_true_label

# Names of the 46 positions of a survey line, in order.
LAYOUT = (
    "sheet", "chain", "co_owned", "state",
    "southj", "centralj", "northj", "shore", "pa1", "pa2",
    "empft", "emppt", "nmgrs", "wage_st", "hrsopen", "meals", "bonus", "special", "psoda",
    "empft2", "emppt2", "nmgrs2", "wage_st2", "hrsopen2", "meals2", "bonus2", "special2", "status2",
    "type2", "open2r", "date2", "firstin2", "psoda2",
    "price01", "price02", "price03", "price04", "price05", "price06", "price07", "price08", "price09",
    "price10", "price11", "price12", "price13",
)
REGIONS = ("southj", "centralj", "northj", "shore", "pa1", "pa2")
IDS = ("sheet", "chain", "co_owned", "state")
WAVE_FIELDS = ("empft", "emppt", "nmgrs", "wage_st", "hrsopen")


def tokens(raw: str | Column = "raw") -> Column:
    """Tokens of a line: trimmed, split on runs of white space."""
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.split(F.trim(r), r"\s+")


def number(token: Column) -> Column:
    """A token as a double; ``.`` or a non-numeric token is NULL."""
    return token.try_cast("double")


def whole(x: Column) -> Column:
    """An integer when the double is a whole number, else NULL."""
    return F.when(x == F.floor(x), x.try_cast("int"))


def parse_lines(lines: DataFrame, layout: Sequence[str] = LAYOUT) -> DataFrame:
    """Name and type the positions of each line: every field a double, plus ``line_no``."""
    t = tokens("raw")
    return lines.select("line_no", *[number(F.get(t, i)).alias(name) for i, name in enumerate(layout)])


def non_numeric_lines(lines: DataFrame) -> DataFrame:
    """Lines holding a token that is neither ``.`` nor a number, with those tokens."""
    t = tokens("raw")
    bad = F.filter(t, lambda x: (x != ".") & x.try_cast("double").isNull())
    return lines.select("line_no", "raw", bad.alias("bad_tokens")).where(F.size("bad_tokens") > 0)


def fte(empft: Column, emppt: Column, nmgrs: Column, part_time_weight: float = 0.5) -> Column:
    """Full-time-equivalent employment: full-time + managers + weight x part-time."""
    return empft + nmgrs + part_time_weight * emppt


def stack_waves(parsed: DataFrame, suffixes: Sequence[str] = ("", "2")) -> DataFrame:
    """One typed row per line and wave, with a single region category (first dummy set)."""
    region = first_true_label({r: F.col(r) == 1 for r in REGIONS})
    waves = []
    for w, suffix in enumerate(suffixes, start=1):
        fields = {f: F.col(f + suffix) for f in WAVE_FIELDS}
        waves.append(F.struct(
            F.lit(w).alias("wave"),
            *[v.alias(f) for f, v in fields.items()],
            fte(fields["empft"], fields["emppt"], fields["nmgrs"]).alias("fte"),
        ))
    return parsed.select(
        "line_no",
        *[whole(F.col(c)).alias(c) for c in IDS],
        region.alias("region"),
        F.inline(F.array(*waves)),
    ).select("line_no", "wave", *IDS, "region", *WAVE_FIELDS, "fte")


def wave_means(waves: DataFrame, groups: Sequence[int] = (0, 1)) -> DataFrame:
    """Mean FTE and the number of stores with an FTE per (state, wave), for the given states."""
    return (
        waves.where(F.col("state").isin(list(groups)))
        .groupBy("state", "wave")
        .agg(F.avg("fte").alias("fte_mean"), F.count("fte").alias("stores"))
    )


def did_means(means: DataFrame) -> DataFrame:
    """Two-by-two difference in means with the treated group's counterfactual, as one row."""
    def cell(state: int, wave: int) -> Column:
        return F.max(F.when((F.col("state") == state) & (F.col("wave") == wave), F.col("fte_mean")))

    row = means.agg(
        cell(0, 1).alias("before_0"), cell(0, 2).alias("after_0"),
        cell(1, 1).alias("before_1"), cell(1, 2).alias("after_1"),
    )
    cf = F.col("before_1") - (F.col("before_0") - F.col("after_0"))
    return row.withColumn("counterfactual", cf).withColumn("effect", F.col("after_1") - F.col("counterfactual"))


def crosstab_shares(df: DataFrame, row: str, col: str, col_values: Sequence[int]) -> DataFrame:
    """Counts per (row, col) with each cell's share of its column total; absent cells count 0.

    Rows or columns with a NULL key are left out. The column values are
    given, so the table is one pivoted aggregate and no key combinations are
    generated by a join.
    """
    wide = (df.where(F.col(row).isNotNull() & F.col(col).isin(list(col_values)))
            .groupBy(row).pivot(col, list(col_values)).count().fillna(0))
    long = wide.select(row, F.inline(F.array(*[
        F.struct(F.lit(v).alias(col), F.col(str(v)).cast("long").alias("stores")) for v in col_values])))
    totals = long.groupBy(col).agg(F.sum("stores").alias("_total"))
    return long.join(F.broadcast(totals), col).select(
        row, col, "stores", F.try_divide(F.col("stores"), F.col("_total")).alias("share"))


def store_summary(waves: DataFrame) -> DataFrame:
    """Mean employment, full-time share, starting wage and opening hours per wave, a column for each state.

    Each mean skips the stores that lack the variable. ``pct_fte`` is the
    mean of the stores' percentages. One aggregate gives all means.
    """
    values = {"fte": F.col("fte"), "pct_fte": 100 * F.try_divide(F.col("empft"), F.col("fte")),
              "wage_st": F.col("wage_st"), "hrsopen": F.col("hrsopen")}
    means = waves.agg(*[
        F.avg(F.when((F.col("wave") == w) & (F.col("state") == s), x)).alias(f"{name}_{w}_{s}")
        for w in (1, 2) for name, x in values.items() for s in (1, 0)])
    return means.select(F.inline(F.array(*[
        F.struct(F.lit(w).alias("wave"), F.lit(name).alias("variable"), F.col(f"{name}_{w}_1").alias("state_1"),
                 F.col(f"{name}_{w}_0").alias("state_0"))
        for w in (1, 2) for name in values])))


def wage_histogram(waves: DataFrame, bins: int = 23, groups: Sequence[int] = (0, 1)) -> DataFrame:
    """Starting wages per wave and state in equal bins that the states share, as percent of the state's stores.

    Bins are centred on multiples of the wave's width and closed on the right; wages within 1e-9 of an edge belong below
    it. Equal wages all fall in bin 0, centred on that wage.
    """
    rows = waves.where(F.col("state").isin(list(groups)) & F.col("wage_st").isNotNull()).select("wave", "state", "wage_st")
    low = F.min("wage_st")
    widths = rows.groupBy("wave").agg(low.alias("_low"), ((F.max("wage_st") - low) / (bins - 1)).alias("_w"))
    place = F.ceil(F.try_divide(F.col("wage_st") - 1e-9, F.col("_w")) - 0.5).cast("int")
    counts = rows.join(F.broadcast(widths), "wave").groupBy(
        "wave", "state", F.coalesce(place, F.lit(0)).alias("bin"), "_w", "_low").agg(F.count(F.lit(1)).alias("stores"))
    totals = counts.groupBy("wave", "state").agg(F.sum("stores").alias("_total"))
    return counts.join(F.broadcast(totals), ["wave", "state"]).select(
        "wave", "state", "bin", F.when(F.col("_w") == 0, F.col("_low")).otherwise(F.col("bin") * F.col("_w")).alias("center"),
        "stores", (100 * F.col("stores") / F.col("_total")).alias("percent"))


# Value labels of the survey's codes, and the names under which the regions are published.
CHAINS = {1: "bk", 2: "kfc", 3: "roys", 4: "wendys"}
STATES = {1: "New Jersey", 0: "Pennsylvania"}
REGION_NAMES = {"southj": "southj", "centralj": "centralj", "northj": "northj", "shore": "shorej", "pa1": "phillypa", "pa2": "eastonpa"}
MEALS = {0: "none", 1: "free meals", 2: "reduced price meals", 3: "both free and reduced price meals"}
STATUSES = {
    0: "refused second interview", 1: "answered 2nd interview", 2: "closed for renovations", 3: "closed permanently",
    4: "closed for highway construction", 5: "closed due to Mall fire",
}
OBSERVATIONS = {1: "February 1992", 2: "November 1992"}

# What each column of the published dataset holds.
DESCRIPTIONS = {
    "line_no": "Line of the raw survey file",
    "observation": "Month of the interview: before or after the rise of New Jersey's minimum wage",
    "sheet": "Store id",
    "sheet_repeated": "Whether several lines have this store id",
    "chain": "Restaurant chain",
    "co_owned": "Whether the company owns the store",
    "state": "State of the store",
    "region": "Part of the state",
    "empft": "Full-time employees",
    "emppt": "Part-time employees",
    "nmgrs": "Managers and assistant managers",
    "wage_st": "Starting wage, dollars per hour",
    "hrsopen": "Hours open per day",
    "fte": "Full-time-equivalent employment: full-time staff, managers and half of the part-time staff",
    "meals": "Free or reduced-price meals for employees",
    "bonus": "Whether new workers get a cash bonus",
    "special": "Whether there is a special programme for new workers",
    "status": "Outcome of the second interview",
    "type": "How the second interview was held",
    "date": "Date of the second interview",
}


def labelled(code: str | Column, names: Mapping[object, str], other: str | None = None) -> Column:
    """The label of a code; ``other`` for codes without one, NULL for NULL."""
    code = F.col(code) if isinstance(code, str) else code
    found = None
    for value, name in names.items():
        found = F.when(code == value, name) if found is None else found.when(code == value, name)
    return found.otherwise(F.when(code.isNotNull(), other)) if other else found


def short_date(number: Column, century: int = 1900) -> Column:
    """A date written as the number yymmdd; NULL if there is no such day."""
    digits = F.lpad((F.lit(century * 10_000) + whole(number)).cast("string"), 8, "0")
    return F.when(number.between(0, 999_999), F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def mend_repeated_id(lines: DataFrame, key: str, repeated: int, where: Column, instead: int) -> DataFrame:
    """Give the lines ``where`` another id, if several lines have the id ``repeated``.

    ``<key>_repeated`` says whether an id is still shared; a missing id is not. Ids are counted in an aggregate, so one that
    many lines share stays out of any single task.
    """
    def counts(df: DataFrame) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg((F.count(F.lit(1)) > 1).alias("_several"))

    doubled = lines.join(counts(lines.where(F.col(key) == repeated)), key, "left")
    mended = doubled.withColumn(key, F.when(F.col("_several") & where, instead).otherwise(F.col(key))).drop("_several")
    return mended.join(counts(mended), key, "left").withColumn(f"{key}_repeated", F.coalesce("_several", F.lit(False))).drop("_several")


def labelled_dataset(parsed: DataFrame) -> DataFrame:
    """One row per line and wave with readable categories, and the store id that two chains share mended."""
    ids = mend_repeated_id(parsed.withColumn("sheet", whole(F.col("sheet"))), "sheet", 407, F.col("chain") == 4, 408)
    yes = {1: "yes"}
    waves = []
    for wave, suffix in ((1, ""), (2, "2")):
        fields = {f: F.col(f + suffix) for f in WAVE_FIELDS}
        later = {
            "status": labelled("status2", STATUSES),
            "type": labelled("type2", {1: "phone"}, "personal"),
            "date": short_date(F.col("date2")),
        }
        values = {
            "observation": F.lit(OBSERVATIONS[wave]),
            **fields,
            "fte": fte(fields["empft"], fields["emppt"], fields["nmgrs"]),
            "meals": labelled("meals" + suffix, MEALS),
            "bonus": labelled("bonus" + suffix, yes, "no"),
            "special": labelled("special" + suffix, yes, "no"),
            **{name: F.when(F.lit(wave == 2), x) for name, x in later.items()},
        }
        waves.append(F.struct(*[x.alias(name) for name, x in values.items()]))
    region = first_true_label({name: F.col(r) == 1 for r, name in REGION_NAMES.items()})
    return ids.select(
        "line_no", "sheet", "sheet_repeated", labelled("chain", CHAINS).alias("chain"),
        labelled("co_owned", yes, "no").alias("co_owned"), labelled("state", STATES).alias("state"), region.alias("region"),
        F.inline(F.array(*waves)),
    ).select(*DESCRIPTIONS)
