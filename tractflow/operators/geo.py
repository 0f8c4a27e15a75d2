"""Tract boundaries: standardising, reprojecting and dissolving polygons.

Geometry is a plain nested array (polygons -> rings -> points of x, y), so
projection is a nested ``transform`` of column expressions and dissolving is
an explode to edges plus a grouped count: both run in the JVM, partition by
partition, without a geometry library.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractflow.functions.constants import BOROUGH_COUNTY, STATE
from tractflow.operators.joins import broadcast_if_bounded

# EPSG:2263, NAD83 / New York Long Island (US survey feet): Lambert conformal
# conic with two standard parallels on the GRS 1980 ellipsoid.
NY_LONG_ISLAND_FT = {
    "a": 6378137.0,
    "inv_f": 298.257222101,
    "lat_1": 41.0 + 2.0 / 60.0,
    "lat_2": 40.0 + 40.0 / 60.0,
    "lat_0": 40.0 + 10.0 / 60.0,
    "lon_0": -74.0,
    "false_easting_m": 300000.0,
    "false_northing_m": 0.0,
    "unit_m": 1200.0 / 3937.0,
}


def zone_boundaries(zones: DataFrame, default_zone: int = 0) -> DataFrame:
    """Tract boundary table with the zone defaulted to ``default_zone`` when unassigned."""
    return zones.select("geoid", "boro", F.coalesce("gea", F.lit(default_zone)).alias("gea"), "area_mi",
                        "geometry")


def standardise_layer(
    layer: DataFrame,
    zones: DataFrame,
    tract_col: str,
    borough_col: str = "BoroName",
    geometry: str = "geometry",
    attach: Sequence[str] = ("gea",),
    default_zone: int = 0,
    state: str = STATE,
    borough_county: Mapping[str, str] = BOROUGH_COUNTY,
    params: dict | None = NY_LONG_ISLAND_FT,
) -> DataFrame:
    """One vintage's raw tract layer keyed and zoned like the study's boundary tables.

    ``geoid`` is the state code, the county of the borough name (matched
    without regard to case) and the layer's tract code; ``boro`` is the
    borough name as given. The zone table's ``attach`` columns are joined on
    ``geoid`` (the zone table has one row per tract, so it is broadcast once
    its row count is checked) and a missing ``gea`` becomes ``default_zone``.
    Geometry in longitude and latitude is projected with ``params``
    (``None`` keeps it as given).
    """
    county_map = F.create_map(*[F.lit(x) for k, v in borough_county.items() for x in (k.upper(), v)])
    county = F.try_element_at(county_map, F.upper(F.trim(F.col(borough_col))))
    std = layer.select(
        F.concat(F.lit(state), county, F.col(tract_col)).alias("geoid"),
        F.col(borough_col).alias("boro"),
        F.col(geometry).alias("geometry"),
    )
    if params is not None:
        std = reproject(std, "geometry", params)
    zone_cols = zones.select("geoid", *attach)
    joined = std.join(broadcast_if_bounded(zone_cols, zones), "geoid", "left")
    filled = [F.coalesce(F.col(c), F.lit(default_zone)).alias(c) if c == "gea" else F.col(c) for c in attach]
    return joined.select("geoid", "boro", *filled, "geometry")


def boundary_layers(layers: Mapping[int, tuple[DataFrame, str]], zones: DataFrame, **kwargs) -> DataFrame:
    """Standardise several vintages' layers, ``{year: (layer, tract code column)}``, into one table with ``year``."""
    out = None
    for year, (layer, tract_col) in sorted(layers.items()):
        std = standardise_layer(layer, zones, tract_col, **kwargs).withColumn("year", F.lit(year))
        out = std if out is None else out.unionByName(std)
    if out is None:
        raise ValueError("no boundary layers given")
    return out


def _lcc_constants(p: dict) -> dict:
    f = 1.0 / p["inv_f"]
    e = math.sqrt(2 * f - f * f)

    def m(phi):
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def t(phi):
        s = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - s) / (1 + s)) ** (e / 2)

    p1, p2, p0 = (math.radians(p[k]) for k in ("lat_1", "lat_2", "lat_0"))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    big_f = m(p1) / (n * t(p1) ** n)
    rho0 = p["a"] * big_f * t(p0) ** n
    return {"e": e, "n": n, "F": big_f, "rho0": rho0}


def lcc_point(pt: Column, params: dict = NY_LONG_ISLAND_FT) -> Column:
    """Project one (x = longitude, y = latitude) struct with the Lambert conformal conic (Snyder 1987)."""
    c = _lcc_constants(params)
    e, n = c["e"], c["n"]
    phi = F.radians(pt["y"])
    es = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(e / 2))
    rho = F.lit(params["a"] * c["F"]) * F.pow(t, F.lit(n))
    theta = F.lit(n) * F.radians(pt["x"] - F.lit(params["lon_0"]))
    unit = params["unit_m"]
    x = (F.lit(params["false_easting_m"]) + rho * F.sin(theta)) / unit
    y = (F.lit(params["false_northing_m"]) + F.lit(c["rho0"]) - rho * F.cos(theta)) / unit
    return F.struct(x.alias("x"), y.alias("y"))


def reproject(df: DataFrame, geometry: str = "geometry", params: dict = NY_LONG_ISLAND_FT) -> DataFrame:
    """Map every point of a multipolygon column; nesting and point order are unchanged."""
    projected = F.transform(
        F.col(geometry),
        lambda poly: F.transform(poly, lambda ring: F.transform(ring, lambda pt: lcc_point(pt, params))),
    )
    return df.withColumn(geometry, projected)


def ring_edges(df: DataFrame, keys: list[str], geometry: str = "geometry") -> DataFrame:
    """Undirected edges between consecutive ring points, lesser endpoint (by x, then y) first."""
    rings = df.select(*keys, F.explode(F.flatten(F.col(geometry))).alias("_ring"))
    pairs = rings.select(
        *keys,
        F.explode(F.arrays_zip(F.slice("_ring", 1, F.size("_ring") - 1).alias("a"),
                               F.slice("_ring", 2, F.size("_ring")).alias("b"))).alias("_e"),
    )
    a, b = F.col("_e.a"), F.col("_e.b")
    a_first = (a["x"] < b["x"]) | ((a["x"] == b["x"]) & (a["y"] <= b["y"]))
    lo = F.when(a_first, a).otherwise(b)
    hi = F.when(a_first, b).otherwise(a)
    return pairs.select(*keys, lo["x"].alias("x1"), lo["y"].alias("y1"), hi["x"].alias("x2"), hi["y"].alias("y2"))


def dissolve(df: DataFrame, by: str, geometry: str = "geometry") -> DataFrame:
    """Outline edges per category: edges found exactly once among the category's areas.

    Interior edges are shared by two neighbours and cancel; a NULL category
    is a category of its own. ``tracts`` is the category's area count.
    """
    edges = ring_edges(df, [by], geometry)
    outline = edges.groupBy(by, "x1", "y1", "x2", "y2").count().where(F.col("count") == 1).drop("count")
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias("tracts"))
    joined = outline.join(F.broadcast(counts.withColumnRenamed(by, "_by")),
                          outline[by].eqNullSafe(F.col("_by")), "left")
    return joined.select(by, "x1", "y1", "x2", "y2", "tracts")


def compare_typology(zones: DataFrame, typology: str = "typology", zoned: Column | None = None) -> DataFrame:
    """Tracts per typology among all tracts and among zoned tracts (NULL, not 0, when none is zoned)."""
    zoned = zoned if zoned is not None else F.coalesce(F.col("gea").isin(1, 2), F.lit(False))
    n_zoned = F.count(F.when(zoned, 1))
    return zones.groupBy(typology).agg(
        F.count(F.lit(1)).alias("all_tracts"), F.when(n_zoned > 0, n_zoned).alias("zoned_tracts")
    )


def corner_points(df: DataFrame, keys: Sequence[str], geometry: str = "geometry", digits: int = 6) -> DataFrame:
    """Distinct (keys, x, y) of the corner points of all rings, holes and islands included.

    Coordinates are rounded, so that points which differ by noise agree; points lacking one are left out.
    """
    rings = df.select(*keys, F.explode(geometry).alias("_polygon")).select(*keys, F.explode("_polygon").alias("_ring"))
    points = rings.select(*keys, F.explode("_ring").alias("_point"))
    rounded = [F.round(f"_point.{c}", digits).alias(c) for c in ("x", "y")]
    return points.select(*keys, *rounded).where("x is not null and y is not null").distinct()


def rings_around(areas: DataFrame, inside: Column, key: str = "geoid", geometry: str = "geometry") -> DataFrame:
    """(key, ring): zoned for the areas ``inside``, bordering for those that share a corner point with one, else distant.

    Neighbours meet in an equi-join on points, so no pair of areas is compared.
    """
    flagged = areas.select(key, F.coalesce(inside, F.lit(False)).alias("_inside"), geometry)
    points = corner_points(flagged, [key, "_inside"], geometry)
    taken = points.where("_inside").select("x", "y")
    near = points.where("not _inside").join(taken, ["x", "y"], "left_semi").select(key).distinct().withColumn("_near", F.lit(True))
    ring = F.when(F.col("_inside"), "zoned").when(F.col("_near"), "bordering").otherwise("distant")
    return flagged.drop(geometry).join(near, key, "left").select(key, ring.alias("ring"))
