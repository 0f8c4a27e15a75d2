"""Jobs over tract boundaries and typologies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractflow.operators import geo
from tractflow.operators import neighbourhoods as nb
from tractflow.sources.tables import Tables
from tractflow.sources.writers import read_back, run_dir, write_parquet


def zone_boundaries(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The standardised tract boundary table (zone defaulted to 0), written as Parquet."""
    out = geo.zone_boundaries(Tables(spark, folder).tract_zones)
    path = write_parquet(out, run_dir(spark, "zone_boundaries", out_dir))
    return read_back(spark, path, out)


def reproject_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Tract polygons in EPSG:2263 (New York Long Island state plane, US feet)."""
    return geo.reproject(Tables(spark, folder).tract_zones.select("geoid", "geometry"))


def dissolve_by_typology(spark: SparkSession, folder: str) -> DataFrame:
    """Outline edges of the union of each typology's tracts, with the typology's tract count."""
    return geo.dissolve(Tables(spark, folder).tract_zones, "typology")


def typology_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Tracts per typology among all tracts and among zoned tracts."""
    return geo.compare_typology(Tables(spark, folder).tract_zones)


def neighbourhood_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Adjoining tracts of one typology as neighbourhoods, each with its closed outline, for the typology map.

    Tracts without data form a category of their own. ``outline`` has polygons, rings and points like the tracts' geometry.
    """
    typology = F.when(F.col("typology") != "Missing Data", F.col("typology")).alias("typology")
    tracts = Tables(spark, folder).tract_zones.select("geoid", typology, "gea", "area_mi", "geometry")
    grouped = tracts.join(nb.neighbourhoods(tracts, "typology"), "geoid")
    counts = grouped.groupBy("neighbourhood", "typology").agg(
        F.count(F.lit(1)).alias("tracts"), F.count(F.when(F.col("gea").isin(1, 2), 1)).alias("zoned_tracts"),
        F.sum("area_mi").alias("area_mi"))
    none = F.array().cast(tracts.schema["geometry"].dataType)
    return counts.join(nb.outlines(grouped, "neighbourhood"), "neighbourhood", "left").withColumn("outline", F.coalesce("outline", none))
