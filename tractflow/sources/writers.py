"""Sinks: Parquet and CSV tables, partitioned by a column when asked, and a shared work folder.

Jobs write their outputs under a run folder of the cluster's shared
checkpoint location (``spark.checkpoint.dir``), never a machine-local
temporary folder, and read them back so later steps start from the written
table instead of recomputing the lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster, or pass out_dir")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A fresh output folder for one run of a job: ``out_dir`` if given, else under the shared folder."""
    base = out_dir.rstrip("/") if out_dir else f"{shared_dir(spark)}/tractflow"
    return f"{base}/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a Parquet table (failing if the path exists, so no earlier output is replaced)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, null_value: str = "NA") -> str:
    """Write a headed CSV table with missing values spelled ``null_value``."""
    writer = df.write.mode("errorifexists").option("header", True).option("nullValue", null_value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written Parquet table with the schema and column order of the frame that made it."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
