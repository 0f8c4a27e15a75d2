"""Declared schemas of the study's input tables and a reader for them.

Each table is one Parquet dataset ``{folder}/{name}.parquet``. Reading with a
declared schema keeps types stable (ids stay strings) and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _I, _L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


POINT = T.StructType([T.StructField("x", _D, True), T.StructField("y", _D, True)])
# Multipolygon: polygons -> rings (first outer, others holes) -> points.
GEOMETRY = T.ArrayType(T.ArrayType(T.ArrayType(POINT, True), True), True)

OCCUPIED_CELLS = [2] + [5 + 21 * c + 4 * i for c in range(4) for i in range(5)]
VACANT_CELLS = [3 + 5 * b + c for b in range(4) for c in range(4)]

SCHEMAS: dict[str, T.StructType] = {
    "variable_codes": _struct(
        ("descriptor", _S), ("idx", _S), ("table_acs", _S), ("variable_acs", _S),
        ("table_acs_09", _S), ("variable_acs_09", _S), ("summary_file2000", _S), ("table_dec2000", _S),
    ),
    "survey_estimates": _struct(
        ("geoid", _S), ("name", _S), ("variable", _S), ("estimate", _D), ("moe", _D), ("year", _I),
    ),
    "decennial_counts": _struct(("geoid", _S), ("variable", _S), ("value", _D), ("sumfile", _S)),
    "tract_links": _struct(
        ("state2000", _S), ("countyfips2000", _S), ("tract2000", _S), ("geoid2000", _S),
        ("pop2000", _D), ("units2000", _D), ("area2000", _D),
        ("state2010", _S), ("county2010", _S), ("tract2010", _S), ("geoid2010", _S),
        ("pop2000_part", _D), ("units2000_part", _D), ("pop2000_calc_pct", _D),
        ("units2000_calc_pct", _D), ("area_part_pct", _D),
    ),
    "renter_occupied": _struct(
        ("geoid", _S), ("year", _I),
        *[(f"t15c_{k}{n}", _D) for n in OCCUPIED_CELLS for k in ("est", "moe")],
    ),
    "renter_vacant": _struct(
        ("geoid", _S), ("year", _I),
        *[(f"t17b_{k}{n}", _D) for n in VACANT_CELLS for k in ("est", "moe")],
    ),
    "permit_filings": _struct(
        ("permit_id", _L), ("borough", _S), ("census_tract", _S), ("bin", _S), ("bldg_type", _S),
        ("residential", _S), ("job_type", _S), ("work_type", _S), ("permit_type", _S),
        ("permit_status", _S), ("filing_status", _S), ("filing_date", _S), ("issuance_date", _S),
        ("expiration_date", _S), ("job_start_date", _S), ("job_description", _S),
        ("loaded_at", T.TimestampNTZType()),
    ),
    "unit_completions": _struct(
        ("centract10", _S), ("comp2010ap", _D), *[(f"comp{y}", _D) for y in range(2010, 2020)],
    ),
    "tract_zones": _struct(
        ("geoid", _S), ("boro", _S), ("gea", _I), ("area_mi", _D), ("typology", _S), ("geometry", GEOMETRY),
    ),
    "store_survey_lines": _struct(("line_no", _L), ("raw", _S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy accessor for the input tables of one folder: ``Tables(spark, folder).permit_filings``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._scans: dict[str, DataFrame] = {}

    def derived(self, key: str, build) -> DataFrame:
        """A frame derived from these tables, built once per accessor and shared by every branch."""
        if key not in self._scans:
            self._scans[key] = build()
        return self._scans[key]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            # One scan object per table, so every branch of a plan shares its file listing.
            if name not in self._scans:
                self._scans[name] = read_table(self.spark, self.folder, name)
            return self._scans[name]
        raise AttributeError(name)
