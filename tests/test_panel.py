"""The panel's values, its gaps, matched controls and report tables, recomputed in plain Python from the written panel."""

import math
import os
import statistics

import pytest
from pyspark.sql import functions as F

from tractflow.operators.matching import nearest_matches, standardised
from tractflow.plans import housing, measures, models, panel, permits


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r.asDict() for r in panel.tract_panel(spark, folder).collect()]


def test_panel_joins_each_source_once(spark, folder, rows):
    found = {(r["geoid2010"], r["year"]): r for r in rows}
    zones = {r["geoid"]: r for r in spark.read.parquet(f"{folder}/tract_zones.parquet").collect()}
    assert len(found) == len(rows) and {g for g, _ in found} <= set(zones)
    assert all(r["gea"] == (zones[r["geoid2010"]]["gea"] or 0) for r in rows)
    survey = {(r["geoid2010"], r["year"], r["descriptor"]): r["total"] for r in measures.survey_2010_19_measures(spark, folder).collect()}
    active = {(r["geoid2010"], r["year"]): r for r in permits.permit_activity(spark, folder).collect()}
    best = {(r["geoid2010"], r["year"]): r for r in housing.affordability_panel(spark, folder).collect()}
    for key, r in found.items():
        if r["year"] >= 2010:
            assert r["total_pop"] == survey.get((*key, "total_pop")) and r["gini"] == survey.get((*key, "gini"))
        assert r["demos"] == (active[key]["demolitions"] if key in active else None)
        assert r["rntafflcl"] == (pytest.approx(best[key]["rntafflcl"]) if key in best else None)
        assert r["period"] == ("Pre" if r["year"] < 2010 else "Post1" if r["year"] < 2017 else "Post2")
        built = [x["new_const"] for x in rows if x["year"] == r["year"] and x["new_const"] is not None]
        assert r["cnstprop"] == (pytest.approx(r["new_const"] / sum(built)) if r["new_const"] is not None and sum(built) else None)


def test_units_of_2009_come_from_the_change_in_households(spark, folder, rows):
    filled = {r["geoid2010"]: r for r in panel.impute_net_units_2009(spark, folder).collect()}
    compared = 0
    for r in filled.values():
        if r["recorded"] is None and r["total_hh"] is not None and r["total_hh_2000"] is not None:
            compared += 1
            assert r["new_units"] == round((r["total_hh"] - r["total_hh_2000"]) / 9)
    assert compared > 0
    assert all(r["new_units"] == filled[r["geoid2010"]]["new_units"] for r in rows if r["year"] == 2009 and r["geoid2010"] in filled)


def test_gaps_are_counted_per_year_and_variable(spark, folder, rows):
    found = models.panel_gaps(spark, folder).collect()
    assert len(found) == 312
    for r in found:
        year = [x for x in rows if x["year"] == r["year"]]
        without = [x for x in year if x[r["variable"]] is None]
        sole = [x for x in without if all(x[c] is not None for c in models.COVARIATES if c != r["variable"])]
        assert tuple(r)[2:] == (len(year), len(without), len(sole))


def test_every_treated_tract_gets_its_nearest_control(spark, folder, rows):
    found = {r["outcome"]: tuple(r)[1:] for r in models.matched_controls(spark, folder).collect()}
    known = [r for r in rows if r["year"] == 2009 and r["gea"] in (0, 1) and all(r[c] is not None for c in models.LIKENESS)]
    spread = {c: statistics.stdev(r[c] for r in known) for c in models.LIKENESS} if len(known) > 1 else {}
    point = lambda r: [r[c] / spread[c] for c in models.LIKENESS if spread[c]]
    controls = [r for r in known if r["gea"] == 0]
    pairs = [(r["geoid2010"], min(controls, key=lambda x: (math.dist(point(r), point(x)), x["geoid2010"]))["geoid2010"]) for r in known if r["gea"] == 1]

    def change(geoid, outcome):
        means = [[r[outcome] for r in rows if r["geoid2010"] == geoid and r["period"] == p and r[outcome] is not None] for p in ("Pre", "Post1")]
        return statistics.mean(means[1]) - statistics.mean(means[0]) if all(means) else None

    assert set(found) == set(models.OUTCOMES) and pairs
    for outcome, (n, effect, error) in found.items():
        gaps = [a - b for a, b in ((change(t, outcome), change(c, outcome)) for t, c in pairs) if a is not None and b is not None]
        assert n == len(gaps) and effect == (pytest.approx(statistics.mean(gaps), abs=1e-9) if gaps else None)
        assert error == (pytest.approx(statistics.stdev(gaps) / len(gaps) ** 0.5, abs=1e-9) if len(gaps) > 1 else None)


def test_matches_do_not_depend_on_blocks(spark):
    areas = spark.range(300).select(F.format_string("%03d", "id").alias("k"), (F.col("id") % 7).cast("double").alias("a"), F.lit(3.0).alias("flat"), (F.col("id") % 5).cast("double").alias("b"))
    rows = standardised(areas, ["a", "flat", "b"])
    asked, held = rows.where("k < '040'"), rows.where("k >= '040'")
    one, many = (sorted(map(tuple, nearest_matches(asked, held, "k", ["a", "flat", "b"], n).collect())) for n in (1000, 9))
    assert one == many and len(one) == 40 and all(d == 0 and int(m) == min(x for x in range(40, 300) if x % 35 == int(k) % 35) for k, m, d in one)


def test_treated_tracts_without_any_control_stay_unmatched(spark):
    areas = spark.range(4).select(F.col("id").cast("string").alias("k"), F.col("id").cast("double").alias("a"))
    nobody = areas.where("k = 'x'")
    assert nearest_matches(areas, nobody, "k", ["a"]).count() == nearest_matches(nobody, areas, "k", ["a"]).count() == 0
    panel_rows = spark.createDataFrame([("1", "Pre", 1.0)], "geoid2010 string, period string, gini double")
    found = models.matched_effects(panel_rows, spark.createDataFrame([], "geoid2010 string, match string, distance double"), ["gini"])
    assert [tuple(r) for r in found.collect()] == [("gini", 0, None, None)]


def test_residuals_follow_control_growth(spark, folder, rows):
    found = {(r["outcome"], r["geoid2010"]): r for r in models.trend_residuals(spark, folder).collect()}
    outcome = "newcomers"

    def mean(group, years):
        yearly = [[r[outcome] for r in rows if r["year"] == y and r["gea"] == group and r[outcome] is not None] for y in years]
        return statistics.mean(statistics.mean(x) for x in yearly if x)

    pre, post = mean(0, (2000, 2009)), mean(0, range(2010, 2017))
    treated = {r["geoid2010"] for r in rows if r["gea"] == 1}
    compared = 0
    for geoid in treated:
        own = sorted((r["year"], r[outcome]) for r in rows if r["geoid2010"] == geoid and r["year"] < 2017 and r[outcome] is not None)
        if own and own[0][0] < 2010 <= own[-1][0]:
            expected = own[0][1] * (post - pre) / pre
            residual = own[-1][1] - own[0][1] - expected
            compared += 1
            assert found[outcome, geoid]["residual"] == pytest.approx(residual)
            assert found[outcome, geoid]["perc_residual"] == pytest.approx(max(-5, min(5, residual / expected)))
    assert compared > 0


def test_estimates_are_near_the_exact_counts(spark, folder):
    from tractflow.operators import permits as pm
    from tractflow.sources.tables import Tables

    t = Tables(spark, folder)
    counted = pm.counted(pm.clean_permits(t.permit_filings))
    exact = {(r[0], r[1]): r[2] for r in counted.groupBy("borough", "year").agg(F.countDistinct("bin")).collect()}
    found = permits.approx_distinct_buildings(spark, folder).collect()
    assert {tuple(r)[:2] for r in found} == set(exact)
    assert all(abs(r[2] - exact[r[0], r[1]]) <= max(2, 0.2 * exact[r[0], r[1]]) for r in found)
