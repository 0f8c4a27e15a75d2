"""Joining adjoining areas of one category and drawing their common outline.

Areas meet in joins on their edges and are grouped in rounds of joins, whatever their number. An outline is a single value
of the result, so the edges of one outline are put together in one task; edges inside a neighbourhood are gone by then.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractflow.sources.writers import read_back, run_dir, write_parquet

# Outlines are stitched by functions that ship with their helpers, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Point = tuple[float, float]
EDGE = ["x1", "y1", "x2", "y2"]


def rounded_edges(areas: DataFrame, keys: list[str], geometry: str = "geometry", digits: int = 6) -> DataFrame:
    """(keys, x1, y1, x2, y2) for each side of each ring, in rounded points, the lesser point first.

    Points lacking a coordinate are passed over, and sides without length are left out.
    """
    rings = areas.select(*keys, F.explode(geometry).alias("_polygon")).select(*keys, F.explode("_polygon").alias("_ring"))
    points = F.transform(F.filter("_ring", lambda p: p["x"].isNotNull() & p["y"].isNotNull()), lambda p: F.struct(
        (F.round(p["x"], digits) + 0.0).alias("x"), (F.round(p["y"], digits) + 0.0).alias("y")))
    sides = rings.withColumn("_ring", points).where(F.size("_ring") > 1).select(*keys, F.explode(F.arrays_zip(
        F.slice("_ring", 1, F.size("_ring") - 1).alias("a"), F.slice("_ring", 2, F.size("_ring")).alias("b"))).alias("_e"))
    low, high = F.least("_e.a", "_e.b"), F.greatest("_e.a", "_e.b")
    return sides.where(F.col("_e.a") != F.col("_e.b")).select(
        *keys, low["x"].alias("x1"), low["y"].alias("y1"), high["x"].alias("x2"), high["y"].alias("y2"))


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, least): the least node that can be reached from each node in the pairs (a, b).

    Each round, nodes take the least label among their neighbours, then the label of their label, so that labels travel
    twice as far every time. Rounds are written to the shared folder, which keeps plans short and survives lost executors.
    """
    spark = links.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        return read_back(spark, write_parquet(df, run_dir(spark, name)), df)

    pairs = kept(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = kept(pairs.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least")), "labels")
    while True:
        near = pairs.join(labels, pairs["b"] == labels["node"]).groupBy("a").agg(F.min("least").alias("near"))
        spread = labels.join(near, labels["node"] == near["a"]).select("node", F.least("least", "near").alias("least"), F.col("least").alias("old"))
        jump = labels.select(F.col("node").alias("least"), F.col("least").alias("further"))
        moved = kept(spread.join(jump, "least").select("node", F.least("least", "further").alias("least"), "old"), "labels")
        labels = moved.drop("old")
        if moved.where("least <> old").isEmpty():
            return labels


def _covered_sectors(sides: list[tuple[Point, Point]]) -> Iterator[tuple[Point, Point, Point]]:
    """(point, first, second) for each covered sector around each point: it lies between the sides to first and second.

    Around a point, covered and open sectors take turns. Which is which spreads from point to point; for a new stretch of
    outline it is counted west of its westernmost point, where only other stretches lie.
    """
    around: dict[Point, list[Point]] = {}
    for a, b in sides:
        around.setdefault(a, []).append(b)
        around.setdefault(b, []).append(a)
    for point, ends in around.items():
        ends.sort(key=lambda end: math.atan2(end[1] - point[1], end[0] - point[0]))
    x1, y1, x2, y2 = np.array([(*a, *b) for a, b in sides]).T
    covered: dict[Point, int] = {}  # 0 if the sector after a point's first side is covered, else 1
    for start in sorted(around):
        if start not in covered:
            crossing = (y1 > start[1]) != (y2 > start[1])
            west = x1[crossing] + (start[1] - y1[crossing]) * (x2 - x1)[crossing] / (y2 - y1)[crossing] < start[0]
            covered[start] = np.count_nonzero(west) % 2  # the sector after the last side is the one to the west
            reached = [start]
            while reached:
                point = reached.pop()
                for place, end in enumerate(around[point]):
                    if end not in covered:
                        # The sector after this side is the one before the way back.
                        covered[end] = (covered[point] + place + around[end].index(point) + 1) % 2
                        reached.append(end)
    for point, ends in around.items():
        for place in range(covered[point], len(ends), 2):
            yield point, ends[place], ends[(place + 1) % len(ends)]


def _rings(sides: list[tuple[Point, Point]]) -> Iterator[list[Point]]:
    """Closed rings that pass no point twice, run so that the covered area lies to their left."""
    partners: dict[tuple[Point, Point], Point] = {}
    starts = []
    for point, first, second in _covered_sectors(sides):
        partners[point, first], partners[point, second] = second, first
        starts.append((point, first))
    left = set(sides)
    for start, end in starts:
        path, places = [start], {start: 0}
        while (side := (min(path[-1], end), max(path[-1], end))) in left:
            left.remove(side)
            after = partners[end, path[-1]]
            if end in places:
                yield [*path[places[end] :], end]
                for point in path[places[end] + 1 :]:
                    del places[point]
                del path[places[end] + 1 :]
            else:
                places[end] = len(path)
                path.append(end)
            end = after


def signed_area(ring: list[Point]) -> float:
    """Positive if the ring runs counter-clockwise."""
    x0, y0 = ring[0]
    return sum((a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0) for a, b in zip(ring, ring[1:])) / 2


def _holds(ring: np.ndarray, x: float, y: float) -> bool:
    a, b = ring[:-1], ring[1:]
    crossing = (a[:, 1] > y) != (b[:, 1] > y)
    a, b = a[crossing], b[crossing]
    return bool(np.count_nonzero(a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1]) < x) % 2)


def outline(sides: list[tuple[Point, Point]]) -> list[list[list[Point]]]:
    """Polygons made of exactly the given sides, each side once: an outer ring, then its holes, all closed.

    The sides, each with its lesser point first, must form closed lines. What an odd number of lines surrounds is covered. Areas that touch in a corner only
    are polygons of their own.
    """
    rings = []
    for ring in _rings(sides) if sides else ():
        least = ring.index(min(ring))
        rings.append([*ring[least:-1], *ring[: least + 1]])
    outer = sorted((r for r in rings if signed_area(r) > 0), key=signed_area)
    polygons, arrays = [[r] for r in outer], [np.array(r) for r in outer]
    for hole in sorted(r for r in rings if signed_area(r) <= 0):
        (x1, y1), (x2, y2) = hole[:2]
        around = (i for i, ring in enumerate(arrays) if _holds(ring, (x1 + x2) / 2, (y1 + y2) / 2))
        place = next(around, None)
        polygons.append([hole]) if place is None else polygons[place].append(hole)
    return sorted(polygons)


def neighbourhoods(areas: DataFrame, category: str, key: str = "geoid", geometry: str = "geometry") -> DataFrame:
    """(key, neighbourhood): the least key among the areas of one category that a chain of shared sides links.

    NULL is a category of its own. Areas that only share a corner aren't linked.
    """
    sides = rounded_edges(areas, [key, category], geometry).distinct()
    least = F.min(key).over(Window.partitionBy(category, *EDGE))
    links = sides.select(F.col(key).alias("a"), least.alias("b")).where("a <> b")
    groups = linked_groups(links)
    return areas.select(key).join(groups.withColumnRenamed("node", key), key, "left").select(key, F.coalesce("least", key).alias("neighbourhood"))


def outlines(areas: DataFrame, group: str, geometry: str = "geometry") -> DataFrame:
    """(group, outline) of the areas of each group; sides that occur an even number of times are inside and vanish."""
    sides = rounded_edges(areas, [group], geometry).groupBy(group, *EDGE).count().where("count % 2 = 1").drop("count")
    point = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    shape = pa.list_(pa.list_(pa.list_(point)))

    def drawn(key: tuple, table: pa.Table) -> pa.Table:
        columns = [table.column(c).to_pylist() for c in EDGE]
        polygons = outline([((x1, y1), (x2, y2)) for x1, y1, x2, y2 in zip(*columns)])
        nested = [[[{"x": x, "y": y} for x, y in ring] for ring in polygon] for polygon in polygons]
        return pa.table([pa.array([key[0].as_py()], pa.string()), pa.array([nested], shape)], [group, "outline"])

    return sides.groupBy(group).applyInArrow(drawn, f"{group} string, outline array<array<array<struct<x: double, y: double>>>>")
