"""File sources and sinks beyond Parquet: headed and headerless CSV, text lines, GeoJSON lines.

All readers take a declared schema (no type guessing) and one path or glob,
so a folder of yearly files is one scan; the year can be taken from the file
path. Writers never replace an existing path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractflow.sources.tables import GEOMETRY


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             null_value: str = "NA") -> DataFrame:
    """Scan CSV files with a declared schema; with ``header=False`` columns are named by the schema in order."""
    return (spark.read.schema(schema).option("header", header).option("nullValue", null_value)
            .option("mode", "PERMISSIVE").csv(path))


def with_year_from_path(df: DataFrame, pattern: str = r"(?<!\d)((?:19|20)\d{2})(?!\d)", name: str = "year") -> DataFrame:
    """Add the year found in each row's source file path (one scan over a folder of yearly files).

    It is looked for in the file's name, then in its folder's; folders further up, which may be dated too, don't count. For
    the parts of a written table, its folder is the file.
    """
    path = F.regexp_replace(F.col("_metadata.file_path"), "/part-[^/]*$", "")
    parts = [F.regexp_extract(path, place, 1) for place in ("([^/]*)$", "([^/]*)/[^/]*$")]
    return df.withColumn(name, F.coalesce(*[F.regexp_extract(x, pattern, 1).try_cast("int") for x in parts]))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their 1-based position in their file: (file, line_no, line)."""
    whole = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    return whole.select("file", F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line")).select(
        "file", (F.col("pos") + 1).alias("line_no"), "line")


def read_whitespace_table(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Lines of space-separated tokens as typed double columns; ``.`` and non-numbers become NULL."""
    tokens = F.split(F.trim(F.col("value")), r"\s+")
    return spark.read.text(path).select(*[F.get(tokens, i).try_cast("double").alias(n) for i, n in enumerate(names)])


def codebook_names(lines: DataFrame, first: int, last: int, skip: Sequence[int] = (), width: int = 8) -> DataFrame:
    """Variable names from a text codebook: the first ``width`` characters of the given lines, squished.

    Returns (position, name, label) with position counting the kept lines
    from 1 and label the rest of the line, squished (NULL when empty).
    """
    kept = lines.where(F.col("line_no").between(first, last) & ~F.col("line_no").isin(list(skip)))
    name = F.lower(F.trim(F.regexp_replace(F.substring("line", 1, width), r"\s+", " ")))
    label = F.trim(F.regexp_replace(F.substring("line", width + 1, 1 << 20), r"\s+", " "))
    skipped_before = sum((F.when(F.col("line_no") > s, 1).otherwise(0) for s in skip if first <= s <= last),
                         F.lit(0))
    return kept.select((F.col("line_no") - first + 1 - skipped_before).alias("position"), name.alias("name"),
                       F.when(label != "", label).alias("label"))


def apply_codebook(raw: DataFrame, codebook: DataFrame) -> DataFrame:
    """Name a raw table's columns in order from a codebook and attach each label as column metadata.

    ``codebook`` holds (position, name, label), one row per variable, so it
    is read on the driver; its size is the number of columns, not of rows.
    Columns the codebook does not name are left out.
    """
    entries = sorted((r["position"], r["name"], r["label"]) for r in codebook.collect())
    cols = raw.columns
    return raw.select(*[
        F.col(f"`{cols[pos - 1]}`").alias(name, metadata={"label": label} if label else {})
        for pos, name, label in entries if 1 <= pos <= len(cols)
    ])


def labels(df: DataFrame) -> dict[str, str]:
    """Column labels carried in the schema metadata."""
    return {f.name: f.metadata["label"] for f in df.schema.fields if f.metadata.get("label")}


def set_label(df: DataFrame, column: str, label: str) -> DataFrame:
    """Attach (or replace) one column's label, keeping its other metadata."""
    return df.withMetadata(column, {**df.schema[column].metadata, "label": label})


def describe_columns(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Attach a description to columns, as their label and as the comment that catalogs show."""
    for column, text in descriptions.items():
        df = df.withMetadata(column, {**df.schema[column].metadata, "label": text, "comment": text})
    return df


def copy_labels(source: DataFrame, target: DataFrame) -> DataFrame:
    """Restore on ``target`` the labels that same-named columns carry in ``source``."""
    for column, label in labels(source).items():
        if column in target.columns and target.schema[column].metadata.get("label") != label:
            target = set_label(target, column, label)
    return target


def geojson_features(df: DataFrame, geometry: str = "geometry", properties: Sequence[str] | None = None) -> DataFrame:
    """One GeoJSON Feature text per row, with the polygons as a MultiPolygon of [x, y] pairs."""
    properties = list(properties) if properties is not None else [c for c in df.columns if c != geometry]
    coords = F.transform(F.col(geometry), lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, lambda p: F.array(p["x"], p["y"]))))
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(*[F.col(c) for c in properties]).alias("properties"),
        F.struct(F.lit("MultiPolygon").alias("type"), coords.alias("coordinates")).alias("geometry"),
    )
    return df.select(F.to_json(feature).alias("value"))


def write_geojson_lines(df: DataFrame, path: str, geometry: str = "geometry") -> str:
    """Write line-delimited GeoJSON Features (one per row)."""
    geojson_features(df, geometry).write.mode("errorifexists").text(path)
    return path


def read_geojson_lines(spark: SparkSession, path: str, properties: T.StructType) -> DataFrame:
    """Read line-delimited GeoJSON MultiPolygon Features into property columns plus ``geometry``."""
    schema = T.StructType([
        T.StructField("properties", properties),
        T.StructField("geometry", T.StructType([
            T.StructField("type", T.StringType()),
            T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))),
        ])),
    ])
    raw = spark.read.text(path).select(F.from_json("value", schema).alias("f"))
    geometry = F.transform(F.col("f.geometry.coordinates"), lambda poly: F.transform(
        poly, lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))))
    return raw.select("f.properties.*", geometry.cast(GEOMETRY).alias("geometry"))
