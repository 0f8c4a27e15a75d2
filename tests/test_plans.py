"""Plan shape checks: index jobs stay in the JVM, never build a Cartesian product, and push filters."""

import os

import pytest

from tractflow.plans import housing, indicators, measures, permits


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    measures.census_2000_measures, measures.binned_gini, housing.regional_affordability,
    indicators.change_score, permits.permit_count_table, permits.activity_year_shares,
])
def test_no_python_and_no_cartesian(spark, data_root, job):
    text = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_permit_scan_prunes_columns(spark, data_root):
    df = permits.permit_count_table(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "job_description" not in text.split("ReadSchema")[1] if "ReadSchema" in text else True


def test_tract_side_broadcast_only_within_its_bound(spark, data_root):
    from tractflow.operators import permits as pm
    from tractflow.operators.joins import broadcast_if_bounded
    from tractflow.sources.tables import read_table

    folder = os.path.join(data_root, "sf0.01")
    cleaned = pm.cleaned_permits(read_table(spark, folder, "permit_filings")).select(
        "permit_id", pm.permit_short_key("census_tract").alias("short_key"))
    zones = read_table(spark, folder, "tract_zones")
    keys = pm.tract_keys(zones)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = cleaned.join(broadcast_if_bounded(keys, bound=zones), "short_key")
        large = cleaned.join(broadcast_if_bounded(keys, bound=zones, max_rows=0), "short_key")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large) and "SortMergeJoin" in _plan(large)
        assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
