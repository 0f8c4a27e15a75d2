"""DuckDB statements of what the panel jobs return, over views named like the input tables."""

from __future__ import annotations

from tractflow.functions.constants import PANEL_YEARS
from tractflow.plans.housing_sql import AFFORDABILITY_PANEL
from tractflow.plans.indicators_sql import DIVERSITY_ENTROPY, MULTIPLIERS, growth_sql
from tractflow.plans.measures_sql import CENSUS_2000_MEASURES, SURVEY_2009_MEASURES, SURVEY_2010_19_MEASURES

_MEASURES = [
    "total_pop", "white_pop", "black_pop", "api_pop", "latinx_pop", "college", "med_hh_inc", "local", "migrant", "gini",
    "perc_20", "perc_80",
]
_ENTROPY = DIVERSITY_ENTROPY.split("t.year,")[1].split(" AS entropy")[0]
_OUTCOMES = {
    "gini": "gini", "ratio_8020": "perc_80 / NULLIF(perc_20, 0)", "newcomers": "migrant / NULLIF(local + migrant, 0)",
    "entropy": _ENTROPY, "chng_score": (
        f"abs({growth_sql('white_pop')} - {growth_sql('black_pop')} + {growth_sql('college')} + {growth_sql('income')}) / 4"),
    "rntafflcl": "rntafflcl", "rntaffcty": "rntaffcty",
}

OUTCOME_TRENDS = f"""WITH multipliers(year, m) AS (VALUES {MULTIPLIERS}),
census AS ({CENSUS_2000_MEASURES}), survey09 AS ({SURVEY_2009_MEASURES}), survey AS ({SURVEY_2010_19_MEASURES}),
aff AS ({AFFORDABILITY_PANEL}),
long AS (SELECT * FROM census UNION ALL SELECT * FROM survey09 UNION ALL SELECT * FROM survey),
wide AS (
  SELECT geoid2010, year, {", ".join(f"max(total) FILTER (WHERE descriptor = '{d}') AS {d}" for d in _MEASURES)}
  FROM long WHERE geoid2010 IN (SELECT geoid FROM tract_zones) GROUP BY geoid2010, year
),
deflated AS (SELECT w.*, med_hh_inc * m AS income, rntafflcl, rntaffcty
  FROM wide w LEFT JOIN multipliers USING (year) LEFT JOIN aff USING (geoid2010, year)),
outcomes AS (SELECT year, {", ".join(f"{x} AS {name}" for name, x in _OUTCOMES.items())} FROM deflated),
means AS ({" UNION ALL ".join(f"SELECT '{c}' AS outcome, year, avg({c}) AS mean FROM outcomes GROUP BY year" for c in _OUTCOMES)}),
grid AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in _OUTCOMES)}) o(outcome), (VALUES {", ".join(f"({y})" for y in PANEL_YEARS)}) y(year)),
filled AS (
  SELECT outcome, year, CASE WHEN outcome = 'chng_score' AND year = 2000
    THEN lead(mean) OVER (PARTITION BY outcome ORDER BY year) ELSE mean END AS mean
  FROM grid LEFT JOIN means USING (outcome, year)
)
SELECT outcome, year, mean, mean / NULLIF(arg_min(mean, year) FILTER (WHERE mean IS NOT NULL) OVER (PARTITION BY outcome), 0) - 1
  AS relative
FROM filled"""

STATEMENTS = {"outcome_trends": OUTCOME_TRENDS}
