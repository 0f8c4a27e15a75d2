"""DuckDB statements of what the measure jobs return, over views named like the input tables."""

from __future__ import annotations

from tractflow.functions.constants import INCOME_BINS, INCOME_MIDPOINTS, PRICE_MULTIPLIERS, STUDY_COUNTIES

COUNTIES = ", ".join(f"'{c}'" for c in STUDY_COUNTIES)


def pad_sql(c: str) -> str:
    return f"(CASE WHEN length(trim({c})) < 3 THEN lpad(trim({c}), 3, '0') ELSE trim({c}) END)"


def strict_sum_sql(x: str) -> str:
    return f"(CASE WHEN count(*) = count({x}) THEN sum({x}) END)"


DICTIONARY_CTE = f"""
dictionary AS (
  SELECT 'acs' AS vintage, descriptor, table_acs || '_' || {pad_sql('variable_acs')} AS code,
         CAST(NULL AS VARCHAR) AS sumfile
  FROM variable_codes WHERE trim(descriptor) <> '' AND table_acs IS NOT NULL AND variable_acs IS NOT NULL
  UNION ALL
  SELECT 'acs09', descriptor, table_acs_09 || '_' || {pad_sql('variable_acs_09')}, CAST(NULL AS VARCHAR)
  FROM variable_codes WHERE trim(descriptor) <> '' AND table_acs_09 IS NOT NULL AND variable_acs_09 IS NOT NULL
  UNION ALL
  SELECT 'dec2000', descriptor, table_dec2000, summary_file2000
  FROM variable_codes WHERE trim(descriptor) <> '' AND table_dec2000 IS NOT NULL AND summary_file2000 IS NOT NULL
),
crosswalk AS (
  SELECT geoid2000, geoid2010, pop2000_calc_pct / 100 AS pop_w, units2000_calc_pct / 100 AS units_w
  FROM tract_links WHERE countyfips2000 IN ({COUNTIES})
)"""


def _inequality_select(source: str) -> str:
    """Gini, perc_20 and perc_80 per geoid from a long (geoid, descriptor, total) relation."""
    k = len(INCOME_BINS)
    cols = ", ".join(f"max(CASE WHEN descriptor = '{b}' THEN total END) AS n{i}" for i, b in enumerate(INCOME_BINS))
    m = [repr(float(v)) for v in INCOME_MIDPOINTS]
    cum = [" + ".join(f"{m[j]} * n{j}" for j in range(i + 1)) for i in range(k)]
    t = "(h * med)"
    y = [f"({m[i]} * n{i})" for i in range(k - 1)]
    rest = f"({t} - ({cum[-1]}))"
    y.append(f"(CASE WHEN {rest} < 0 THEN 0.0 ELSE {rest} END)")
    p = [f"(n{i} / h)" for i in range(k)]
    cum_p = [" + ".join(p[: i + 1]) for i in range(k)]
    score = " + ".join(f"({y[i]} / {t}) * ({p[i]} + 2 * (1 - ({cum_p[i]})))" for i in range(k))
    defined = " AND ".join(["h IS NOT NULL", "med IS NOT NULL", "h <> 0", f"{t} <> 0"]
                           + [f"n{i} IS NOT NULL" for i in range(k)])
    share = [f"(CASE WHEN ({cum[i]}) / {t} > 1 THEN 1.0 ELSE ({cum[i]}) / {t} END)" for i in range(k)]

    def point(q: float, fallback: float) -> str:
        cands = ", ".join(f"CASE WHEN {share[i]} >= {q} AND {share[i - 1]} <= {q} THEN {m[i]} END"
                          for i in range(1, k))
        return f"coalesce(list_max([{cands}]), {fallback})"

    return f"""
  SELECT geoid, gini,
         CASE WHEN gini IS NOT NULL THEN p20 END AS perc_20,
         CASE WHEN gini IS NOT NULL THEN p80 END AS perc_80
  FROM (
    SELECT geoid,
           CASE WHEN {defined} THEN (CASE WHEN abs(1 - ({score})) > 1 THEN 1.0 ELSE abs(1 - ({score})) END) END
             AS gini,
           CASE WHEN {defined} THEN {point(0.2, 5000.0)} END AS p20,
           CASE WHEN {defined} THEN {point(0.8, 200000.0)} END AS p80
    FROM (
      SELECT geoid, {cols},
             max(CASE WHEN descriptor = 'total_hh' THEN total END) AS h,
             max(CASE WHEN descriptor = 'med_hh_inc' THEN total END) AS med
      FROM {source}
      WHERE descriptor IN ({", ".join(f"'{b}'" for b in INCOME_BINS)}, 'total_hh', 'med_hh_inc')
      GROUP BY geoid
    )
  )"""


def _with_inequality(source: str) -> str:
    bins = ", ".join(f"'{b}'" for b in INCOME_BINS)
    return f"""
  SELECT geoid, descriptor, total FROM {source}
  WHERE descriptor NOT IN ({bins}, 'gini', 'perc_20', 'perc_80')
  UNION ALL
  SELECT geoid, d.descriptor, CASE d.descriptor WHEN 'gini' THEN gini WHEN 'perc_20' THEN perc_20 ELSE perc_80 END
  FROM ineq_{source}, (VALUES ('gini'), ('perc_20'), ('perc_80')) d(descriptor)"""


def _moved(source: str, year: int) -> str:
    return f"""
  SELECT x.geoid2010, m.descriptor, {strict_sum_sql('m.total * x.pop_w')} AS total, {year} AS year
  FROM {source} m LEFT JOIN crosswalk x ON x.geoid2000 = m.geoid
  GROUP BY x.geoid2010, m.descriptor"""


SURVEY_2009_CTES = DICTIONARY_CTE + f""",
rows09 AS (
  SELECT DISTINCT * FROM survey_estimates WHERE year = 2009 AND substr(geoid, 3, 3) IN ({COUNTIES})
),
long09 AS (
  SELECT r.geoid, c.descriptor, {strict_sum_sql('r.estimate')} AS total
  FROM rows09 r JOIN (SELECT DISTINCT descriptor, code FROM dictionary WHERE vintage = 'acs09') c
    ON r.variable = c.code
  GROUP BY r.geoid, c.descriptor
),
ineq_long09 AS ({_inequality_select('long09')}),
full09 AS ({_with_inequality('long09')})"""

CENSUS_2000_CTES = DICTIONARY_CTE + f""",
rows00 AS (SELECT DISTINCT * FROM decennial_counts WHERE substr(geoid, 3, 3) IN ({COUNTIES})),
summed00 AS (
  SELECT r.geoid, c.descriptor, {strict_sum_sql('r.value')} AS total
  FROM rows00 r JOIN (SELECT DISTINCT descriptor, code, sumfile FROM dictionary WHERE vintage = 'dec2000') c
    ON r.variable = c.code AND r.sumfile = c.sumfile
  GROUP BY r.geoid, c.descriptor
),
long00 AS (
  SELECT geoid, descriptor, CASE WHEN descriptor = 'migrant' THEN total / 5 ELSE total END AS total FROM summed00
),
ineq_long00 AS ({_inequality_select('long00')}),
full00 AS ({_with_inequality('long00')})"""

SURVEY_2010_19_CTES = DICTIONARY_CTE + f""",
rows1019 AS (
  SELECT DISTINCT * FROM survey_estimates WHERE year BETWEEN 2010 AND 2019 AND substr(geoid, 3, 3) IN ({COUNTIES})
),
long1019 AS (
  SELECT r.geoid AS geoid2010, c.descriptor, {strict_sum_sql('r.estimate')} AS total, r.year
  FROM rows1019 r JOIN (SELECT DISTINCT descriptor, code FROM dictionary WHERE vintage = 'acs') c
    ON r.variable = c.code
  GROUP BY r.geoid, c.descriptor, r.year
)"""

VARIABLE_DICTIONARY = f"""WITH {DICTIONARY_CTE}
SELECT vintage, descriptor, code, sumfile FROM dictionary"""

TRACT_CROSSWALK = f"""
SELECT geoid2000, geoid2010, pop2000_calc_pct / 100 AS pop_multiplier_2000b_to_2010b,
       units2000_calc_pct / 100 AS units_multiplier_2000b_to_2010b,
       coalesce(sum(pop2000_calc_pct / 100) OVER (PARTITION BY geoid2000) = 0, false) AS pop_mult_missing,
       coalesce(sum(units2000_calc_pct / 100) OVER (PARTITION BY geoid2000) = 0, false) AS units_mult_missing
FROM tract_links WHERE countyfips2000 IN ({COUNTIES})"""

SURVEY_2010_19_MEASURES = f"""WITH {SURVEY_2010_19_CTES}
SELECT geoid2010, descriptor, total, year FROM long1019"""

SURVEY_2009_MEASURES = f"""WITH {SURVEY_2009_CTES}
{_moved('full09', 2009)}"""

CENSUS_2000_MEASURES = f"""WITH {CENSUS_2000_CTES}
{_moved('full00', 2000)}"""

BINNED_GINI = f"""WITH {SURVEY_2009_CTES}
SELECT geoid, gini FROM ineq_long09"""

BINNED_PERCENTILES = f"""WITH {SURVEY_2009_CTES}
SELECT geoid, perc_20, perc_80 FROM ineq_long09"""

REAPPORTION_POPULATION = f"""WITH {CENSUS_2000_CTES}
SELECT x.geoid2010, {strict_sum_sql('m.total * x.pop_w')} AS total_pop
FROM (SELECT * FROM long00 WHERE descriptor = 'total_pop') m LEFT JOIN crosswalk x ON x.geoid2000 = m.geoid
GROUP BY x.geoid2010"""

SURVEY_EXTRACT_VALIDATION = f"""WITH {DICTIONARY_CTE},
rows AS (SELECT DISTINCT * FROM survey_estimates)
SELECT geoid, variable, estimate, CASE WHEN moe <> -222222222 THEN moe END AS moe, year
FROM rows r
WHERE substr(geoid, 3, 3) IN ({COUNTIES})
  AND EXISTS (SELECT 1 FROM dictionary d
              WHERE d.vintage = CASE WHEN r.year < 2010 THEN 'acs09' ELSE 'acs' END AND d.code = r.variable)"""

MEASURE_CHANGE_SIGNIFICANCE = f"""WITH {SURVEY_2010_19_CTES},
parts AS (
  SELECT r.geoid AS geoid2010, c.descriptor, r.year, estimate * f AS estimate,
         CASE WHEN moe <> -222222222 THEN moe * f END AS moe
  FROM (SELECT *, CASE year WHEN 2014 THEN {PRICE_MULTIPLIERS[2014]} ELSE 1 END AS m FROM rows1019) r
  JOIN (SELECT DISTINCT descriptor, code FROM dictionary WHERE vintage = 'acs') c ON r.variable = c.code,
  LATERAL (SELECT CASE WHEN c.descriptor = 'med_hh_inc' THEN r.m ELSE 1 END AS f)
),
totals AS (
  SELECT geoid2010, descriptor, year, {strict_sum_sql('estimate')} AS total, sqrt({strict_sum_sql('moe * moe')}) AS margin
  FROM parts GROUP BY ALL
)
SELECT a.geoid2010, a.descriptor, a.total AS total_2014, b.total AS total_2019, b.total - a.total AS change,
       sqrt(a.margin ^ 2 + b.margin ^ 2) AS change_moe, abs(b.total - a.total) > sqrt(a.margin ^ 2 + b.margin ^ 2) AS significant
FROM totals a JOIN totals b ON a.geoid2010 = b.geoid2010 AND a.descriptor = b.descriptor AND a.year = 2014 AND b.year = 2019"""

STATEMENTS = {
    "measure_change_significance": MEASURE_CHANGE_SIGNIFICANCE,
    "variable_dictionary": VARIABLE_DICTIONARY,
    "tract_crosswalk": TRACT_CROSSWALK,
    "survey_2010_19_measures": SURVEY_2010_19_MEASURES,
    "survey_2009_measures": SURVEY_2009_MEASURES,
    "census_2000_measures": CENSUS_2000_MEASURES,
    "binned_gini": BINNED_GINI,
    "binned_percentiles": BINNED_PERCENTILES,
    "reapportion_population": REAPPORTION_POPULATION,
    "survey_extract_validation": SURVEY_EXTRACT_VALIDATION,
}
