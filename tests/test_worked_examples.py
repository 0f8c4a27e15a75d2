"""Small hand-computed cases of the study's formulas, built in the test."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractflow.functions.columns import parse_date, permit_short_key, strict_sum, tract_short_key
from tractflow.functions.constants import INCOME_BINS, INCOME_MIDPOINTS
from tractflow.operators import classes as cl
from tractflow.operators import crosswalk as xw
from tractflow.operators import housing as hs
from tractflow.operators import panel as pn
from tractflow.operators.effects import significance
from tractflow.operators.inequality import binned_inequality
from tractflow.operators.regression import ols, prune_collinear, t_two_sided_p, vif_from_cross


def _bins_long(spark, key, counts, median):
    rows = [(key, b, float(counts.get(m, 0))) for b, m in zip(INCOME_BINS, INCOME_MIDPOINTS)]
    rows += [(key, "total_hh", float(sum(counts.values()))), (key, "med_hh_inc", float(median))]
    return spark.createDataFrame(rows, "geoid string, descriptor string, total double")


GINI_CASES = [
    ({5000: 20, 27500: 30, 55000: 30, 112500: 15, 200000: 5}, 45000, 0.37125, 27500, 112500, 0.452850),
    ({5000: 40, 55000: 50, 200000: 10}, 59000, 0.603390, 55000, 200000, 0.506061),
    ({55000: 100}, 55000, 0.0, 55000, 55000, 0.0),
    ({5000: 100}, 5000, 0.0, 5000, 200000, 0.0),
]


@pytest.mark.parametrize("counts,median,gini,p20,p80,standard", GINI_CASES)
def test_binned_gini_and_points(spark, counts, median, gini, p20, p80, standard):
    long = _bins_long(spark, "a", counts, median)
    row = binned_inequality(long, ["geoid"]).first()
    assert row["gini"] == pytest.approx(gini, abs=1e-6)
    assert (row["perc_20"], row["perc_80"]) == (p20, p80)
    std = binned_inequality(long, ["geoid"], total="midpoints").first()
    assert std["gini"] == pytest.approx(standard, abs=1e-6)


def test_gini_missing_and_zero_households(spark):
    long = _bins_long(spark, "a", {5000: 0}, 0).union(
        _bins_long(spark, "b", {5000: 10}, 5000).where(F.col("descriptor") != "inc_bin_03"))
    rows = {r["geoid"]: r for r in binned_inequality(long, ["geoid"]).collect()}
    assert rows["a"]["gini"] is None and rows["a"]["perc_20"] is None
    assert rows["b"]["gini"] is None


def test_reapportion_examples(spark):
    xwalk = spark.createDataFrame([("A", "X", 0.6, 0.5), ("A", "Y", 0.4, 0.5), ("B", "Y", 1.0, 1.0)],
                                  f"geoid2000 string, geoid2010 string, {xw.POP_WEIGHT} double, {xw.UNITS_WEIGHT} double")
    counts = spark.createDataFrame([("A", "n", 100.0), ("B", "n", 50.0), ("A", "m", 40000.0), ("B", "m", 60000.0),
                                    ("C", "n", 7.0)], "geoid string, descriptor string, total double")
    out = {(r["geoid2010"], r["descriptor"]): r["total"] for r in xw.reapportion(counts, xwalk).collect()}
    assert out[("X", "n")] == pytest.approx(60) and out[("Y", "n")] == pytest.approx(90)
    assert out[("X", "m")] == pytest.approx(24000) and out[("Y", "m")] == pytest.approx(76000)
    assert out[(None, "n")] is None  # an unlinked source goes to a NULL target with a NULL weight
    units = spark.createDataFrame([("A", 5.0)], "geoid string, units double")
    moved = {r["geoid2010"]: r["units"] for r in xw.reapportion_counts(units, xwalk, ["units"]).collect()}
    assert moved == {"X": 2.0, "Y": 2.0}


def test_supply_rules(spark):
    occ = spark.createDataFrame(
        [("t", 2000, "eli", inc, float(v)) for inc, v in zip(["eli", "vli", "li", "modplus"], [1, 2, 3, 9])],
        "tract_id string, year int, cost_tier string, income_tier string, units double")
    vac = spark.createDataFrame([("t", 2000, "eli", 10.0)], "tract_id string, year int, cost_tier string, vacant double")
    once = hs.tier_supply_demand(occ, vac, vacant_rows=1).where("tier = 'eli'").first()["supply"]
    four = hs.tier_supply_demand(occ, vac, vacant_rows=4).where("tier = 'eli'").first()["supply"]
    assert once == 25 and four == 55


def test_affordability_example(spark):
    rows = []
    for tract, supply, demand in [("A", [10, 20, 30, 40], [40, 30, 20, 10]), ("B", [40, 30, 20, 10], [20, 30, 50, 0])]:
        for tier, s, d in zip(["eli", "vli", "li", "modplus"], supply, demand):
            rows.append((tract, 2010, tier, float(s), float(d)))
    tiers = spark.createDataFrame(rows, "geoid2010 string, year int, tier string, supply double, demand double")
    shares = spark.createDataFrame([(2010, t, 0.0, p) for t, p in zip(["eli", "vli", "li", "modplus"],
                                                                     [0.30, 0.30, 0.35, 0.05])],
                                   "year int, ami string, existing_hh_cty double, prop_hh_cty double")
    out = sorted((r["geoid2010"], r["tier"], round(r["rntafflcl"], 6), round(r["rntaffcty"], 6))
                 for r in hs.affordability_indices(tiers, shares).collect())
    assert out == [("A", "modplus", 0.35, 0.38), ("B", "li", 0.74, 0.645), ("B", "modplus", 0.74, 0.695)]
    last = hs.affordability_indices(tiers, shares, ties="last").where("geoid2010 = 'B'").collect()
    assert len(last) == 1 and last[0]["rntaffcty"] == pytest.approx(0.695)


def test_entropy_and_change_score(spark):
    df = spark.createDataFrame([(40.0, 30.0, 10.0, 10.0, 10.0, 100.0)], "w double, b double, a double, l double, o double, t double")
    assert df.select(pn.entropy(["w", "b", "a", "l"], "t")).first()[0] == pytest.approx(1.188225, abs=1e-6)
    assert df.select(pn.entropy(["w", "b", "a", "l", "o"], "t")).first()[0] == pytest.approx(1.418484, abs=1e-6)
    panel = spark.createDataFrame([("x", 2010, 400.0, 300.0, 100.0, 50000.0), ("x", 2011, 440.0, 240.0, 150.0, 55000.0)],
                                  "g string, y int, w double, b double, c double, i double")
    score = panel.select("y", pn.change_score({"w": 1, "b": -1, "c": 1, "i": 1}, "g", "y").alias("s")).orderBy("y").collect()
    assert score[0]["s"] is None and score[1]["s"] == pytest.approx(0.225)


def test_growth_undefined_is_one(spark):
    df = spark.createDataFrame([("x", 2000, 0.0), ("x", 2009, 0.0), ("x", 2010, None), ("x", 2011, 5.0)],
                               "g string, y int, v double")
    got = [r[0] for r in df.select(pn.growth("v", "g", "y")).orderBy(F.col("y")).collect()]
    assert got[0] is None and got[1:] == [1.0, 1.0, 1.0]


def test_quantile_classes_example(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 10.0, None]], "v double")
    cuts = cl.pooled_cuts(df, "v")
    assert [round(x, 6) for x in cuts.first()["cuts"]] == [1.0, 1.8, 2.6, 3.4, 5.2, 10.0]
    out = [r["class"] for r in cl.classify(df, "v", cuts).collect()]
    assert sorted(out) == sorted(["Lowest", "Low", "Middle", "High", "Highest", "Highest"])
    nulls = cl.classify(df, "v", cuts, missing="null").where(F.col("v").isNull()).first()["class"]
    assert nulls is None


def test_ols_toy_did(spark):
    rows = []
    for treat, pre, post in [(0, [4, 6], [9, 11]), (1, [6, 8], [14, 16])]:
        rows += [(float(v), 0.0, float(treat), 0.0) for v in pre]
        rows += [(float(v), 1.0, float(treat), float(treat)) for v in post]
    df = spark.createDataFrame(rows, "y double, time double, gea double, did double")
    fit = {r["term"]: r for r in ols(df, "y", ["did", "time", "gea"]).collect()}
    assert fit["intercept"]["estimate"] == pytest.approx(5)
    assert fit["time"]["estimate"] == pytest.approx(5) and fit["gea"]["estimate"] == pytest.approx(2)
    assert fit["did"]["estimate"] == pytest.approx(3) and fit["did"]["std_err"] == pytest.approx(2)
    assert fit["did"]["p_value"] == pytest.approx(0.208, abs=1e-3)
    assert fit["did"]["r_squared"] == pytest.approx(0.934156, abs=1e-6)
    x = np.array([[r[3], r[1], r[2]] for r in rows])
    c = x - x.mean(axis=0)
    vifs = vif_from_cross(c.T @ c)
    assert vifs == pytest.approx([3.0, 2.0, 2.0])


def test_ols_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 3)) * [1.0, 1000.0, 0.01]
    y = 2 + x @ [1.5, -0.002, 30.0] + rng.normal(size=200)
    df = spark.createDataFrame([tuple(map(float, (yy, *xx))) for yy, xx in zip(y, x)], "y double, a double, b double, c double")
    fit = {r["term"]: r["estimate"] for r in ols(df.repartition(5), "y", ["a", "b", "c"]).collect()}
    coef = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)[0]
    assert [fit[k] for k in ["intercept", "a", "b", "c"]] == pytest.approx(coef.tolist(), rel=1e-8)


def test_t_p_values():
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)
    assert t_two_sided_p(2.0, 1e6) == pytest.approx(math.erfc(2 / math.sqrt(2)), abs=1e-5)
    assert t_two_sided_p(2.776445105, 4) == pytest.approx(0.05, abs=1e-6)


def test_prune_drops_ties_together():
    rng = np.random.default_rng(3)
    a = rng.normal(size=500)
    x = np.column_stack([a, a + 1e-3 * rng.normal(size=500), rng.normal(size=500)])
    c = x - x.mean(axis=0)
    kept = [n for n, _ in prune_collinear(c.T @ c, ["a", "a2", "z"])]
    assert "z" in kept and len(kept) <= 2


def test_significance_rounds_first(spark):
    df = spark.createDataFrame([("did", 3.0, 0.0007), ("x", 1.23456, 0.2)], "term string, est double, p double")
    stars, label = significance("p", "est", "term")
    got = {r[0]: (r[1], r[2]) for r in df.select("term", stars, label).collect()}
    assert got["did"] == ("**", "did: 3.000**")  # 0.0007 rounds to 0.001, which is not below 0.001
    assert got["x"] == ("", "x: 1.235")


def test_parse_date_formats(spark):
    df = spark.createDataFrame([(s,) for s in ["05/15/2005", "2015-02-28", "02/30/2015", "00/00/0000", "", None,
                                                "N/A", "03/04/68", "03/04/69", " 2019-01-10 "]], "s string")
    got = [r[0] for r in df.select(parse_date("s").cast("string")).collect()]
    assert got == ["2005-05-15", "2015-02-28", None, None, None, None, None, "2068-03-04", "1969-03-04", "2019-01-10"]


def test_short_keys(spark):
    df = spark.createDataFrame([("36061000100", "00001"), ("36061000102", "102"), ("36061010100", "0101"),
                                ("36061000101", " 101 "), ("36061000103", "1a")], "geoid string, tract string")
    got = df.select(tract_short_key("geoid"), permit_short_key("tract")).collect()
    assert [tuple(r) for r in got] == [("1", "1"), ("102", "102"), ("101", "101"), ("101", "101"), ("103", None)]


def test_strict_sum(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", 2.0)], "k string, v double")
    got = {r[0]: r[1] for r in df.groupBy("k").agg(strict_sum("v")).collect()}
    assert got == {"a": None, "b": 2.0}


def test_moment_paths_agree(spark):
    from tractflow.operators.regression import moment_matrices

    rng = np.random.default_rng(11)
    rows = [(str(g), *map(float, rng.normal(size=3) * [1.0, 1e5, 1e-3])) for g in rng.integers(0, 3, size=300)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double").repartition(7)
    jvm = moment_matrices(df, ["a", "b", "c"], "g")
    arrow = moment_matrices(df, ["a", "b", "c"], "g", jvm_max_cols=0)
    assert set(jvm) == set(arrow)
    for g in jvm:
        assert jvm[g][0] == arrow[g][0]
        assert np.allclose(jvm[g][1], arrow[g][1], rtol=1e-10)
        assert np.allclose(jvm[g][2], arrow[g][2], rtol=1e-8)


def test_state_plane_projection_known_points(spark):
    from tractflow.operators.geo import lcc_point

    # The projection origin maps to the false easting; a midtown point lands near its state-plane position.
    pts = spark.createDataFrame([((-74.0, 40.0 + 10 / 60),), ((-73.9857, 40.7484),)], "p struct<x:double,y:double>")
    got = [tuple(r[0]) for r in pts.select(lcc_point(F.col("p"))).collect()]
    assert got[0] == pytest.approx((984250.0, 0.0), abs=1e-3)
    assert got[1] == pytest.approx((988212.0, 211939.0), abs=50.0)


def test_two_class_ordinal_matches_logistic_regression(spark):
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    from tractflow.operators.ordinal import fit_ordinal, fit_ordinal_many

    rng = np.random.default_rng(5)
    x1, x2 = rng.normal(size=400), rng.normal(size=400) * 100
    y = (0.8 * x1 - 0.01 * x2 + rng.logistic(size=400) > 0.3).astype(int)
    rows = [(["lo", "hi"][v], float(a), float(b), float(v)) for v, a, b in zip(y, x1, x2)]
    df = spark.createDataFrame(rows, "cls string, x1 double, x2 double, label double").repartition(4)
    fit = fit_ordinal(df, "cls", ["x1", "x2"], ["lo", "hi"])
    lr = LogisticRegression(regParam=0.0, standardization=False, maxIter=200, tol=1e-10).fit(
        VectorAssembler(inputCols=["x1", "x2"], outputCol="features").transform(df))
    # logit P(hi) = x'beta - theta, so the slopes equal the logistic ones and theta is minus the intercept.
    assert fit["converged"]
    assert fit["beta"] == pytest.approx(list(lr.coefficients), rel=1e-4)
    assert fit["theta"][0] == pytest.approx(-lr.intercept, rel=1e-4, abs=1e-6)
    both = fit_ordinal_many(df, {"a": ("cls", ["x1", "x2"]), "b": ("cls", ["x1"])}, ["lo", "hi"])
    assert both["a"]["beta"] == pytest.approx(fit["beta"], rel=1e-6)
    assert len(both["b"]["beta"]) == 1


def test_many_partitions_merge_on_executors(spark):
    from tractflow.operators.ordinal import fit_ordinal
    from tractflow.operators.regression import moment_matrices

    rng = np.random.default_rng(3)
    x1, x2 = rng.normal(size=600), rng.normal(size=600) * 10
    y = np.digitize(0.7 * x1 + 0.05 * x2 + rng.logistic(size=600), [-1.0, 0.5])
    rows = [(["lo", "mid", "hi"][v], float(a), float(b)) for v, a, b in zip(y, x1, x2)]
    few = spark.createDataFrame(rows, "cls string, x1 double, x2 double").repartition(3)
    many = few.repartition(150)  # more partitions than one merge level takes, so partials merge in a tree
    m_few = moment_matrices(few, ["x1", "x2"], "cls", jvm_max_cols=0)
    m_many = moment_matrices(many, ["x1", "x2"], "cls", jvm_max_cols=0)
    assert set(m_few) == set(m_many)
    for g in m_few:
        assert m_few[g][0] == m_many[g][0]
        assert np.allclose(m_few[g][1], m_many[g][1], rtol=1e-10)
        assert np.allclose(m_few[g][2], m_many[g][2], rtol=1e-9)
    f_few = fit_ordinal(few, "cls", ["x1", "x2"], ["lo", "mid", "hi"])
    f_many = fit_ordinal(many, "cls", ["x1", "x2"], ["lo", "mid", "hi"])
    assert f_many["beta"] == pytest.approx(f_few["beta"], rel=1e-8)
    assert f_many["theta"] == pytest.approx(f_few["theta"], rel=1e-8)


def test_housing_copies_count_once(spark, data_root):
    from tractflow.operators import housing as hs
    from tractflow.sources.tables import read_table

    odd = os.path.join(data_root, "odd")
    for name, decode in (("renter_occupied", hs.decode_occupied), ("renter_vacant", hs.decode_vacant)):
        rows = read_table(spark, odd, name)
        once = sorted(map(tuple, decode(rows).collect()), key=repr)
        thrice = sorted(map(tuple, decode(rows.unionByName(rows).unionByName(rows)).collect()), key=repr)
        assert thrice == once


def test_exact_quantiles_match_percentile(spark):
    from tractflow.operators.classes import QUINTILES, exact_quantiles

    rng = np.random.default_rng(8)
    n = 20000
    a = rng.normal(size=n) * 1e4
    b = np.round(rng.exponential(size=n), 1)  # many ties
    rows = [(None if i % 17 == 0 else float(x), float(y), None) for i, (x, y) in enumerate(zip(a, b))]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(6)
    probs = [*QUINTILES, 0.33, 0.999]
    want = df.agg(*[F.percentile(c, probs).alias(c) for c in ("a", "b")]).first()
    got = exact_quantiles(df, ["a", "b", "c"], probs)
    assert got["c"] is None
    for c in ("a", "b"):
        assert got[c] == pytest.approx(list(want[c]), rel=1e-12, abs=1e-12)


def test_vif_is_infinite_only_for_dependent_columns():
    x = np.random.default_rng(9).normal(size=(500, 4))
    rows = np.column_stack([x[:, 0], x[:, 1], x[:, 0] + x[:, 1], x[:, 2], x[:, 3]])
    centred = rows - rows.mean(axis=0)
    vifs = vif_from_cross(centred.T @ centred)
    assert np.isinf(vifs[:3]).all() and vifs[3:] == pytest.approx([1, 1], abs=0.05)
    assert [name for name, _ in prune_collinear(centred.T @ centred, list("abcde"))] == ["d", "e"]


def test_unknown_values_stay_unknown_in_effect_tables(spark):
    from tractflow.operators.effects import counterfactual_path, explained_share

    means = spark.createDataFrame([("a", 0, 10.0, 12.0), ("a", 1, 20.0, 25.0), ("b", 0, None, 12.0), ("b", 1, 20.0, 25.0)],
                                  "outcome string, treatment int, pre double, post1 double")
    effects = spark.createDataFrame([("a", 1.5, None), ("b", 1.0, 0.5)], "outcome string, did double, std_err double")
    shares = {r.outcome: r.explained for r in explained_share(means, effects).collect()}
    assert shares == {"a": pytest.approx(0.5), "b": None}
    modelled = next(r for r in counterfactual_path(means, effects).collect()
                    if (r.outcome, r.series, r.x_year) == ("a", "modelled", 2016))
    assert (modelled.y, modelled.lower, modelled.upper) == (23.5, None, None)


def test_did_of_a_known_effect_with_a_covariate_missing_before(spark):
    from tractflow.plans.models import COVARIATES, OUTCOMES, did_fits

    rng = np.random.default_rng(10)
    rows = []
    for tract in range(80):
        for year in (2000, 2009, 2012, 2015):
            gea, time = tract % 2, int(year >= 2010)
            y = 5.0 * time + 2.0 * gea + 3.0 * gea * time + rng.normal() * 0.01
            covariates = [None if c == "migrant" and year == 2000 else float(v) for c, v in zip(COVARIATES, rng.normal(size=len(COVARIATES)))]
            rows.append((f"{tract}", year, gea, *covariates, *[y] * len(OUTCOMES)))
    names = ["geoid2010 string", "year int", "gea int", *[f"{c} double" for c in (*COVARIATES, *OUTCOMES)]]
    for row in did_fits(spark.createDataFrame(rows, ", ".join(names))):
        assert row[1] == pytest.approx(3.0, abs=0.02) and row[6] == len(rows)
        assert {"did", "time", "gea"} <= set(row[7]) and "migrant" not in row[7]


def test_one_missing_cell_makes_a_tracts_demand_zero_at_that_tier_only(spark):
    """Two made-up tracts; the first lacks one cell at tier eli."""
    rows = [(tract, year, cost, income, None if (tract, cost, income) == ("a", "li", "eli") else 10.0)
            for tract in "ab" for year in (2000, 2010) for cost in hs.TIERS for income in hs.TIERS]
    cells = spark.createDataFrame(rows, "tract_id string, year int, cost_tier string, income_tier string, units double")
    vacant = spark.createDataFrame([("a", 2000, "li", 1.0), ("a", 2010, "li", 1.0)],
                                   "tract_id string, year int, cost_tier string, vacant double")
    tiers = hs.tier_supply_demand(cells, vacant, vacant_rows=1, strict_supply=F.col("year") < 2009)
    found = {(r["tract_id"], r["year"], r["tier"]): (r["supply"], r["demand"]) for r in tiers.collect()}
    assert found["a", 2000, "eli"] == found["a", 2010, "eli"] == (40.0, 0.0)
    assert found["a", 2000, "li"] == (0.0, 40.0) and found["a", 2010, "li"] == (31.0, 40.0)
    assert all(found["b", year, tier] == (40.0, 40.0) for year in (2000, 2010) for tier in hs.TIERS)
    shares = {r["ami"]: r["existing_hh_cty"] for r in hs.regional_tier_shares(tiers.where("year = 2010")).collect()}
    assert shares == {"eli": 40.0, "vli": 80.0, "li": 80.0, "modplus": 80.0}
