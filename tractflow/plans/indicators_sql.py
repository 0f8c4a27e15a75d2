"""DuckDB statements of what the indicator jobs return, over views named like the input tables."""

from __future__ import annotations

from tractflow.functions.constants import PRICE_MULTIPLIERS
from tractflow.plans.measures_sql import SURVEY_2010_19_CTES

MULTIPLIERS = ", ".join(f"({y}, {m})" for y, m in sorted(PRICE_MULTIPLIERS.items()))


def measure_rows_sql(descriptors: list[str]) -> str:
    cols = ", ".join(f"max(CASE WHEN descriptor = '{d}' THEN total END) AS {d}" for d in descriptors)
    names = ", ".join(f"'{d}'" for d in descriptors)
    return f"(SELECT geoid2010, year, {cols} FROM long1019 WHERE descriptor IN ({names}) GROUP BY geoid2010, year)"


def growth_sql(x: str) -> str:
    w = "OVER (PARTITION BY geoid2010 ORDER BY year)"
    return (f"(CASE WHEN row_number() {w} = 1 THEN NULL "
            f"ELSE coalesce(({x} - lag({x}) {w}) / NULLIF(lag({x}) {w}, 0), 1.0) END)")


CTES = SURVEY_2010_19_CTES + f""",
multipliers(year, m) AS (VALUES {MULTIPLIERS}),
income AS {measure_rows_sql(['med_hh_inc'])},
cuts AS (SELECT quantile_cont(med_hh_inc, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM income),
classes AS (
  SELECT geoid2010, year,
         CASE WHEN med_hh_inc < q[2] THEN 'Lowest' WHEN med_hh_inc < q[3] THEN 'Low'
              WHEN med_hh_inc < q[4] THEN 'Middle' WHEN med_hh_inc < q[5] THEN 'High' ELSE 'Highest' END AS class
  FROM income, cuts
)"""

DEFLATE_INCOME = f"""WITH {CTES}
SELECT i.geoid2010, i.year, i.med_hh_inc * m.m AS med_hh_inc_real
FROM income i LEFT JOIN multipliers m USING (year)"""

INCOME_RATIO_8020 = f"""WITH {CTES}
SELECT geoid2010, year, perc_80 / NULLIF(perc_20, 0) AS ratio_8020 FROM {measure_rows_sql(['perc_20', 'perc_80'])}"""

NEWCOMER_SHARE = f"""WITH {CTES}
SELECT geoid2010, year, migrant / NULLIF(local + migrant, 0) AS newcomers
FROM {measure_rows_sql(['local', 'migrant'])}"""

POPULATION_GROWTH = f"""WITH {CTES}
SELECT geoid2010, year, {growth_sql('total_pop')} AS pop_growth FROM {measure_rows_sql(['total_pop'])}"""

CHANGE_SCORE = f"""WITH {CTES},
parts AS (
  SELECT p.geoid2010, p.year, white_pop, black_pop, college, med_hh_inc * m.m AS real_income
  FROM {measure_rows_sql(['white_pop', 'black_pop', 'college', 'med_hh_inc'])} p LEFT JOIN multipliers m USING (year)
)
SELECT geoid2010, year,
       abs({growth_sql('white_pop')} - {growth_sql('black_pop')} + {growth_sql('college')}
           + {growth_sql('real_income')}) / 4 AS chng_score
FROM parts"""


def _term(g: str) -> str:
    p = f"({g} / NULLIF(total_pop, 0))"
    return f"coalesce(CASE WHEN {p} > 0 THEN -{p} * ln({p}) END, 0.0)"


DIVERSITY_ENTROPY = f"""WITH {CTES},
tract_years AS (SELECT DISTINCT geoid2010, year FROM long1019)
SELECT t.geoid2010, t.year,
       {' + '.join(_term(g) for g in ['white_pop', 'black_pop', 'api_pop', 'latinx_pop'])} AS entropy
FROM tract_years t LEFT JOIN {measure_rows_sql(['total_pop', 'white_pop', 'black_pop', 'api_pop', 'latinx_pop'])} v
  USING (geoid2010, year)"""

POOLED_QUINTILE_CUTS = f"""WITH {CTES}
SELECT unnest(CAST([0.0, 0.2, 0.4, 0.6, 0.8, 1.0] AS DOUBLE[])) AS prob, unnest(q) AS cut FROM cuts"""

QUANTILE_CLASSES = f"""WITH {CTES}
SELECT geoid2010, year, class FROM classes"""

INCOME_CLASS_COUNTS = f"""WITH {CTES}
SELECT year, class, count(*) AS tracts FROM classes GROUP BY year, class"""

STATEMENTS = {
    "deflate_income": DEFLATE_INCOME,
    "income_ratio_8020": INCOME_RATIO_8020,
    "newcomer_share": NEWCOMER_SHARE,
    "population_growth": POPULATION_GROWTH,
    "change_score": CHANGE_SCORE,
    "diversity_entropy": DIVERSITY_ENTROPY,
    "pooled_quintile_cuts": POOLED_QUINTILE_CUTS,
    "quantile_classes": QUANTILE_CLASSES,
    "income_class_counts": INCOME_CLASS_COUNTS,
}
