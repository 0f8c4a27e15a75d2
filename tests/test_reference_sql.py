"""Each job against its DuckDB statement, on a small scale and on the copy with odd rows."""

import os
from statistics import NormalDist

import pytest

from oracle import assert_same, duck
from tractflow.plans import (
    boundaries, boundaries_sql,
    permits, permits_sql,
)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_parallel_trends(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    found = permits.parallel_trends(spark, folder)
    assert_same(found.drop("p_value"), duck(folder), permits_sql.PARALLEL_TRENDS)
    for row in found.collect():
        assert row.p_value == (pytest.approx(2 - 2 * NormalDist().cdf(abs(row.gap / row.std_err))) if row.std_err else None)


def test_zone_boundaries_keep_geometry(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert_same(boundaries.zone_boundaries(spark, folder), duck(folder), boundaries_sql.ZONE_BOUNDARIES)
