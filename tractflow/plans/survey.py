"""Jobs over the two-wave store employment survey: typed waves, means and the 2 x 2 effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.operators import survey as sv
from tractflow.operators.effects import significance
from tractflow.operators.regression import ols
from tractflow.sources.files import describe_columns
from tractflow.sources.tables import Tables
from tractflow.sources.writers import read_back, run_dir, write_parquet


def waves(t: Tables) -> DataFrame:
    return sv.stack_waves(sv.parse_lines(t.store_survey_lines))


def store_waves(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One typed row per store and wave; lines with non-numeric tokens are written as a report."""
    t = Tables(spark, folder)
    base = run_dir(spark, "store_waves", out_dir)
    write_parquet(sv.non_numeric_lines(t.store_survey_lines), f"{base}/non_numeric_lines")
    out = waves(t)
    write_parquet(out, f"{base}/waves")
    return read_back(spark, f"{base}/waves", out)


def store_survey_did(spark: SparkSession, folder: str) -> DataFrame:
    """Mean full-time-equivalent employment per state and wave."""
    return sv.wave_means(waves(Tables(spark, folder)))


def did_means(spark: SparkSession, folder: str) -> DataFrame:
    """Plain two-by-two difference in mean employment with the treated group's counterfactual."""
    return sv.did_means(sv.wave_means(waves(Tables(spark, folder))))


def fte_regression(t: Tables) -> DataFrame:
    rows = waves(t).where(F.col("fte").isNotNull() & F.col("state").isin(0, 1)).select(
        "fte",
        F.col("state").cast("double").alias("state"),
        (F.col("wave") == 2).cast("double").alias("post"),
        (F.col("state") * (F.col("wave") == 2).cast("int")).cast("double").alias("did"),
    )
    return ols(rows, "fte", ["state", "post", "did"]).drop("group")


def store_fte_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares DiD of store employment on state, wave and their product."""
    return fte_regression(Tables(spark, folder))


def significance_label(spark: SparkSession, folder: str) -> DataFrame:
    """Significance stars and a label for each term of the store regression."""
    fit = fte_regression(Tables(spark, folder))
    stars, label = significance("p_value", "estimate", "term")
    return fit.select("term", stars.alias("stars"), label.alias("label"))


def store_chain_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each chain among the stores of each state (wave-1 rows), as a column-percentage table."""
    stores = waves(Tables(spark, folder)).where(F.col("wave") == 1)
    return sv.crosstab_shares(stores, "chain", "state", [0, 1])


def store_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The stores of both states before and after the wage rise: employment, full-time share, wage and hours."""
    return sv.store_summary(waves(Tables(spark, folder)))


def starting_wage_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How each state's starting wages were spread before and after the wage rise."""
    return sv.wage_histogram(waves(Tables(spark, folder)))


def store_dataset(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The survey as one labelled dataset: readable categories, the doubled store id mended, every column described."""
    out = describe_columns(sv.labelled_dataset(sv.parse_lines(Tables(spark, folder).store_survey_lines)), sv.DESCRIPTIONS)
    path = write_parquet(out, run_dir(spark, "store_dataset", out_dir))
    return read_back(spark, path, out)
