"""Neighbourhoods of made-up square tracts: which adjoin, and outlines that cover exactly their squares."""

import random
from collections import Counter

import pytest

from tractflow.operators.neighbourhoods import linked_groups, neighbourhoods, outline, outlines, signed_area
from tractflow.plans import boundaries
from tractflow.sources.tables import GEOMETRY, read_table


def sides_of(ring):
    return [(min(a, b), max(a, b)) for a, b in zip(ring, ring[1:])]


def square(x, y):
    return [(float(x), float(y)), (x + 1.0, float(y)), (x + 1.0, y + 1.0), (float(x), y + 1.0), (float(x), float(y))]


def test_outlines_hold_each_side_once_and_cover_the_cells():
    rng = random.Random(2)
    for _ in range(1500):
        n = rng.randint(1, 6)
        cells = {(rng.randrange(n), rng.randrange(n)) for _ in range(rng.randint(1, n * n))}
        sides = [side for side, times in Counter(s for cell in cells for s in sides_of(square(*cell))).items() if times % 2]
        rng.shuffle(sides)
        polygons = outline(sides)
        assert Counter(s for polygon in polygons for ring in polygon for s in sides_of(ring)) == Counter(sides)
        assert all(signed_area(p[0]) > 0 and all(signed_area(hole) < 0 for hole in p[1:]) for p in polygons)
        assert sum(signed_area(ring) for p in polygons for ring in p) == len(cells)


def test_lines_that_cross_stay_whole():
    rng = random.Random(3)
    for _ in range(1000):
        times = Counter()
        for _ in range(rng.randint(1, 8)):
            ring = [(float(rng.randrange(6)), float(rng.randrange(6))) for _ in range(4)]
            times.update(s for s in sides_of([*ring, ring[0]]) if s[0] != s[1])
        sides = [side for side, n in times.items() if n % 2]
        found = outline(sides)
        assert Counter(s for polygon in found for ring in polygon for s in sides_of(ring)) == Counter(sides)


def test_groups_of_chains_and_stars(spark):
    rng = random.Random(4)
    names = [f"{i:03}" for i in rng.sample(range(1000), 300)]
    links = list(zip(names[:150], names[1:151])) + [(names[200], x) for x in names[201:]] + [(names[160], names[160])]
    rng.shuffle(links)
    found = {r["node"]: r["least"] for r in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    want = {**dict.fromkeys(names[:151], min(names[:151])), **dict.fromkeys(names[200:], min(names[200:])), names[160]: names[160]}
    assert found == want
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0


def test_tracts_adjoin_along_sides_within_their_category(spark):
    def shape(*rings):
        return [[[{"x": x, "y": y} for x, y in ring]] for ring in rings]

    cells = {"a": (0, 0, "s"), "b": (1, 0, "s"), "c": (2, 1, "s"), "d": (1, 1, None), "e": (0, 1, None), "f": (3, 1, "t"), "g": (0, 2, "s")}
    rows = [(name, kind, shape(square(x, y) if name != "b" else square(x, y)[::-1])) for name, (x, y, kind) in cells.items()]
    rows += [("h", "s", shape(square(3, 3), square(2, 2))), ("i", "s", [])]  # an island beside c, and a tract without a shape
    table = spark.createDataFrame(rows, "geoid string, kind string, geometry " + GEOMETRY.simpleString())
    groups = neighbourhoods(table, "kind")
    assert {r["geoid"]: r["neighbourhood"] for r in groups.collect()} == {
        "a": "a", "b": "a", "c": "c", "d": "d", "e": "d", "f": "f", "g": "g", "h": "c", "i": "i"}
    drawn = {r["neighbourhood"]: r["outline"] for r in outlines(table.join(groups, "geoid"), "neighbourhood").collect()}
    assert set(drawn) == set("acdfg") and [len(p) for p in drawn["c"]] == [1, 1]
    assert [tuple(p) for p in drawn["a"][0][0]] == [(0, 0), (1, 0), (2, 0), (2, 1), (1, 1), (0, 1), (0, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_outlines_of_the_study_cover_their_tracts(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    tracts = read_table(spark, folder, "tract_zones").collect()

    def area(geometry):
        rings = [(i, [(p["x"], p["y"]) for p in ring]) for polygon in geometry for i, ring in enumerate(polygon)]
        return sum(abs(signed_area(ring)) * (-1 if i else 1) for i, ring in rings)

    found = boundaries.neighbourhood_outlines(spark, folder).collect()
    assert sum(r["tracts"] for r in found) == len(tracts)
    assert sum(area(r["outline"]) for r in found) == pytest.approx(sum(area(t["geometry"]) for t in tracts), rel=1e-3)
