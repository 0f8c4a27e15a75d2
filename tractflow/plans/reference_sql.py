"""Collects the DuckDB statements that state what each job returns, keyed by job name."""

from __future__ import annotations

from tractflow.plans import boundaries_sql, housing_sql, indicators_sql, measures_sql, panel_sql, permits_sql, survey_sql


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (boundaries_sql, housing_sql, indicators_sql, measures_sql, panel_sql, permits_sql, survey_sql):
        out.update(module.STATEMENTS)
    return out
