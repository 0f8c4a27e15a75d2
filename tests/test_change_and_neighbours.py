"""Neighbouring zones, citywide trends, significant changes and the labelled store data on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from tractflow.operators import geo
from tractflow.operators import measures as ms
from tractflow.operators import panel as pn
from tractflow.operators import survey as sv
from tractflow.plans import survey
from tractflow.sources.files import labels
from tractflow.sources.tables import GEOMETRY


def square(x, y, size=1.0, turn=0):
    """A closed ring, started at another corner for each ``turn`` and run the other way round if it is odd."""
    ring = [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]
    ring = ring[turn:] + ring[:turn]
    ring = ring[::-1] if turn % 2 else ring
    return [{"x": float(a), "y": float(b)} for a, b in [*ring, ring[0]]]


def test_rings_around_zones_see_holes_islands_and_noise(spark):
    rows = [
        ("zoned", 1, [[square(0, 0, 3), square(1, 1)]]),
        ("in the hole", 0, [[square(1, 1, turn=1)]]),
        ("corner only", None, [[square(3, 3, turn=2)]]),
        ("by its island", 0, [[square(20, 20)], [square(3 + 1e-9, -1, turn=3)]]),
        ("beside without a shared corner", 0, [[square(3, 1.2, 0.5)]]),
        ("lacks coordinates", 0, [[[{"x": 0.0, "y": None}, {"x": None, "y": None}, None]]]),
        ("no shape", 2, []),
    ]
    areas = spark.createDataFrame([("x", *r) for r in rows], "ring string, geoid string, gea int, geometry " + GEOMETRY.simpleString())
    want = {"zoned": "zoned", "in the hole": "bordering", "corner only": "bordering", "by its island": "bordering",
            "beside without a shared corner": "distant", "lacks coordinates": "distant", "no shape": "zoned"}
    for table in (areas, areas.orderBy(F.desc("geoid"))):
        assert {r["geoid"]: r["ring"] for r in geo.rings_around(table, F.col("gea").isin(1, 2)).collect()} == want


def test_trends_start_at_the_first_known_mean(spark):
    rows = spark.createDataFrame([(2000, None, 2.0, None), (2009, 4.0, None, 0.0), (2009, None, None, 0.0), (2010, 3.0, 5.0, 1.0), (2010, 5.0, 1.0, 1.0)],
                                 "year int, score double, other double, zero double")
    found = {(r["outcome"], r["year"]): (r["mean"], r["relative"]) for r in pn.relative_trends(rows, ["score", "other", "zero"], (2000, 2009, 2010, 2011), ["score"]).collect()}
    assert len(found) == 12
    assert [found["score", y] for y in (2000, 2009, 2010, 2011)] == [(4.0, 0.0), (4.0, 0.0), (4.0, 0.0), (None, None)]
    assert [found["other", y] for y in (2000, 2009, 2010)] == [(2.0, 0.0), (None, None), (3.0, 0.5)]
    assert [found["zero", y] for y in (2000, 2009, 2010)] == [(None, None), (0.0, None), (1.0, None)]
    assert pn.relative_trends(rows.limit(0), ["score"], (2000, 2009), ["score"]).count() == 2


def test_changes_are_significant_beyond_their_margin(spark):
    obs = [("t", "a1", 100.0, 3.0, 2014), ("t", "a2", 50.0, 4.0, 2014), ("t", "a1", 160.0, 12.0, 2019), ("t", "a2", 3.0, 0.0, 2019),
           ("t", "i", 10.0, 1.0, 2014), ("t", "i", 20.0, 1.0, 2019), ("t", "only", 1.0, 1.0, 2019),
           ("t", "s", 5.0, -222222222.0, 2014), ("t", "s", 9.0, 1.0, 2019), ("t", "n", None, 1.0, 2014), ("t", "n", 9.0, None, 2019)]
    codes = spark.createDataFrame([("sum", "a1"), ("sum", "a2"), ("income", "i"), ("only", "only"), ("sentinel", "s"), ("null", "n")], "descriptor string, code string")
    totals = ms.rollup_with_margins(spark.createDataFrame(obs, "geoid string, variable string, estimate double, moe double, year int"), codes, ["geoid", "year"])
    found = {r["descriptor"]: tuple(r)[2:] for r in ms.change_between(totals, "geoid", 2014, 2019, {"income": {2014: 2.0, 2019: 1.0}}).collect()}
    assert found["sum"] == (150.0, 163.0, 13.0, 13.0, False)
    assert found["income"] == (20.0, 20.0, 0.0, pytest.approx(5**0.5), False)
    assert found["sentinel"] == (5.0, 9.0, 4.0, None, None) and found["null"] == (None, 9.0, None, None, None)
    assert set(found) == {"sum", "income", "sentinel", "null"}


def test_doubled_store_ids_are_mended_only_where_doubled(spark):
    def lines(*given):
        return sv.parse_lines(spark.createDataFrame([(i, f"{sheet} {chain} 0 1" + " ." * 23 + f" {status} 2 1 {date} . . ") for i, (sheet, chain, status, date) in enumerate(given)], "line_no long, raw string"))

    table = sv.labelled_dataset(lines((407, 4, 1, 921105), (407, 1, 9, 920230), (5, 2, 3, "."), (5, 9, ".", 21105), (".", 3, 0, -5), (".", 3, 0, 0)))
    found = {r["line_no"]: r for r in table.where("observation = 'November 1992'").collect()}
    assert [(r["sheet"], r["sheet_repeated"]) for _, r in sorted(found.items())] == [(408, False), (407, False), (5, True), (5, True), (None, False), (None, False)]
    assert [str(r["date"]) for _, r in sorted(found.items())] == ["1992-11-05", "None", "None", "1902-11-05", "None", "None"]
    assert (found[0]["chain"], found[0]["status"], found[0]["type"], found[0]["co_owned"]) == ("wendys", "answered 2nd interview", "personal", "no")
    assert found[1]["status"] is None and found[3]["chain"] is None
    alone = sv.labelled_dataset(lines((407, 4, 1, 921105))).collect()
    assert [(r["sheet"], r["status"]) for r in alone] == [(407, None), (407, "answered 2nd interview")]


def test_the_written_store_data_describe_every_column(spark, data_root, tmp_path):
    table = survey.store_dataset(spark, f"{data_root}/odd", str(tmp_path))
    again = spark.read.parquet(*map(str, tmp_path.glob("store_dataset/*")))
    assert labels(again) == labels(table) == sv.DESCRIPTIONS and list(sv.DESCRIPTIONS) == table.columns
    assert all(f.metadata["comment"] for f in again.schema)


def test_no_home_is_lost_between_tracts(spark):
    from tractflow.operators.crosswalk import apportion_whole

    links = [("a", "x", 20.0), ("a", "y", 20.0), ("a", "x", 13.0), ("a", "z", 33.0), ("b", "z", 0.0), ("b", "y", None), ("c", "w", 100.0), ("e", "q", 50.0), ("e", "r", 50.0)]
    counts = [("a", "low", 100.0), ("a", "high", 1.0), ("b", "low", 7.0), ("c", "low", 0.0), ("d", "low", 5.0), ("e", "low", 3.0)]
    found = apportion_whole(
        spark.createDataFrame(counts, "geoid string, tier string, units double"),
        spark.createDataFrame(links, "geoid2000 string, geoid2010 string, units2000_calc_pct double"), "units", ["tier"])
    got = {(r["geoid2010"], r["tier"]): r["units"] for r in found.collect()}
    # a: shares 33, 20 and 33 of 86; b has no weight and d no links; e's odd home goes to the first of two equals.
    assert got == {("x", "low"): 39.0, ("y", "low"): 23.0, ("z", "low"): 38.0, ("x", "high"): 1.0, ("y", "high"): 0.0, ("z", "high"): 0.0,
                   (None, "low"): 12.0, ("w", "low"): 0.0, ("q", "low"): 2.0, ("r", "low"): 1.0}


def test_gini_ranges_follow_the_margins(spark):
    import numpy as np

    from tractflow.functions.constants import INCOME_MIDPOINTS
    from tractflow.operators.inequality import gini_error_range

    rng = np.random.default_rng(1)
    rows = []
    for i in range(30):
        counts = rng.integers(0, 200, 16).astype(float)
        margins = [0.0] * 16 if i == 0 else [None, *[5.0] * 15] if i == 1 else (rng.random(16) * 60).tolist()
        rows.append((f"t{i}", None if i == 2 else 0.4, 50_000.0 + 1000 * i, counts.tolist(), margins))
    table = spark.createDataFrame(rows, "geoid string, gini double, median double, counts array<double>, margins array<double>")
    found = {r["geoid"]: tuple(r)[2:] for r in gini_error_range(table, "geoid").collect()}
    assert found == {r["geoid"]: tuple(r)[2:] for r in gini_error_range(table.repartition(7), "geoid").collect()}
    assert found["t0"][0] == found["t0"][1] and found["t1"] == found["t2"] == (None, None)
    for name, _, median, counts, margins in rows[3:]:
        drawn = np.maximum(rng.normal(counts, np.array(margins) / 1.645, (40_000, 16)), 0)  # a plain simulation, bin by bin
        ginis = []
        for n in drawn[:, :]:
            h = n.sum()
            y = n * INCOME_MIDPOINTS
            y[-1] = max(0.0, h * median - y.sum())
            ginis.append(min(1.0, abs(1 - (y / (h * median) * (n / h + 2 * (1 - np.cumsum(n) / h))).sum())))
        low, high = np.percentile(ginis, [5, 95])
        assert found[name] == pytest.approx((low, high), abs=0.1 * (high - low))
        if name == "t6":
            break
