"""The model jobs agree with each other where their definitions overlap."""

import os

import pytest

from tractflow.plans.models import did_contrast_fits, did_fits
from tractflow.plans.panel import build_panel
from tractflow.sources.tables import Tables


def test_zone_one_pre_post1_contrast_is_the_main_did(spark, data_root):
    panel = build_panel(Tables(spark, os.path.join(data_root, "sf0.1"))).persist()
    main = {r[0]: r[1] for r in did_fits(panel)}
    contrasts = {r[1]: r[2] for r in did_contrast_fits(panel) if r[0] == "gea0v1_PrevPost1"}
    panel.unpersist()
    assert set(main) <= set(contrasts)
    for outcome, effect in main.items():
        assert contrasts[outcome] == pytest.approx(effect, rel=1e-6, abs=1e-9)


def test_thresholds_are_ordered_between_consecutive_classes(spark, data_root):
    from tractflow.functions.constants import CLASS_LABELS
    from tractflow.plans.models import OUTCOMES, ordinal_logit_thresholds

    rows = ordinal_logit_thresholds(spark, os.path.join(data_root, "sf0.1")).collect()
    assert {r["var"] for r in rows} == set(OUTCOMES)
    for o in OUTCOMES:
        cuts = sorted((r for r in rows if r["var"] == o), key=lambda r: r["cut"])
        assert [r["cut"] for r in cuts] == list(range(1, len(cuts) + 1))
        for r in cuts:
            assert CLASS_LABELS.index(r["lower_class"]) < CLASS_LABELS.index(r["upper_class"])
            assert r["std_err"] > 0
        assert all(a["threshold"] < b["threshold"] for a, b in zip(cuts, cuts[1:]))
        assert all(a["upper_class"] == b["lower_class"] for a, b in zip(cuts, cuts[1:]))


def test_errors_clustered_by_tract_equal_a_dense_calculation(spark):
    import numpy as np

    from tractflow.operators.regression import clustered_errors, model_moments, ols_from_moments

    rng = np.random.default_rng(3)
    tracts = np.repeat(np.arange(40), 6)
    income, flag, spare = 50_000 + 9_000 * rng.normal(size=240), rng.integers(0, 2, 240), rng.normal(size=240)
    shared = rng.normal(size=40)[tracts]
    one, two = 3 + income / 1e4 - flag + shared + rng.normal(size=240), flag + spare + shared
    rows = [(f"t{t}", *map(float, x)) for t, x in zip(tracts, np.column_stack([income, flag, spare, one, two]))]
    rows += [("t1", None, 1.0, 1.0, 1.0, 1.0), ("t2", float("nan"), 1.0, 1.0, 1.0, None)]  # not complete for either outcome
    table = spark.createDataFrame(rows, "tract string, income double, flag double, spare double, one double, two double").repartition(5)
    models = {"one": ["income", "flag"], "two": ["flag", "income", "spare"]}
    moments = {o: x for (_, o), x in model_moments(table, models).items()}
    fits = {o: ols_from_moments(*moments[o], models[o]) for o in models}
    found = clustered_errors(table, "tract", moments, fits)
    for outcome, y in (("one", one), ("two", two)):
        x = np.column_stack([np.ones(240), *[{"income": income, "flag": flag, "spare": spare}[c] for c in models[outcome]]])
        bread = np.linalg.inv(x.T @ x)
        beta = bread @ x.T @ y
        sums = np.array([((y - x @ beta)[tracts == t, None] * x[tracts == t]).sum(axis=0) for t in range(40)])
        k = x.shape[1]
        want = np.sqrt(np.diag(bread @ sums.T @ sums @ bread) * 40 / 39 * 239 / (240 - k))
        assert fits[outcome]["estimate"] == pytest.approx(beta.tolist(), rel=1e-6)
        assert found[outcome][0] == 40 and found[outcome][1] == pytest.approx(want.tolist(), rel=1e-6)


def test_main_coefficients_agree_with_the_contrast(spark, data_root):
    from tractflow.plans.models import did_coefficient_rows

    panel = build_panel(Tables(spark, os.path.join(data_root, "sf0.1"))).persist()
    contrasts = {r[1]: r[2:4] for r in did_contrast_fits(panel) if r[0] == "gea0v1_PrevPost1"}
    rows = did_coefficient_rows(panel)
    panel.unpersist()
    found = {r[0]: r[2:4] for r in rows if r[1] == "did"}
    assert set(found) == set(contrasts) and len(found) == 8
    for outcome, pair in found.items():
        assert pair == pytest.approx(contrasts[outcome], rel=1e-6)
    assert all(r[4] > 0 and 0 <= r[5] <= 1 and r[7] < r[6] for r in rows)
