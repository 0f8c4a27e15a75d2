"""DuckDB statements of what the permit jobs return, over views named like the input tables.

They restate each job's rules in plain SQL, so tests can compare the Spark
plans with an independent formulation on small and odd inputs.
"""

from __future__ import annotations


def parse_date_sql(c: str) -> str:
    """MM/DD/YYYY, YYYY-MM-DD or MM/DD/YY (00-68 are 20xx) to DATE; anything else NULL."""
    s = f"trim({c})"
    return f"""(CASE
      WHEN regexp_full_match({s}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE)
      WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({s}, '\\d{{2}}/\\d{{2}}/\\d{{2}}') THEN CAST(try_strptime(
           substr({s}, 1, 6) || (CASE WHEN CAST(substr({s}, 7, 2) AS INTEGER) <= 68 THEN '20' ELSE '19' END)
           || substr({s}, 7, 2), '%m/%d/%Y') AS DATE)
    END)"""


BOROUGH_SQL = """(CASE upper(trim(regexp_replace(borough, '\\s+', ' ', 'g')))
      WHEN 'BX' THEN 'BRONX' WHEN 'MN' THEN 'MANHATTAN' WHEN 'BK' THEN 'BROOKLYN'
      WHEN 'QN' THEN 'QUEENS' WHEN 'SI' THEN 'STATEN ISLAND'
      ELSE upper(trim(regexp_replace(borough, '\\s+', ' ', 'g'))) END)"""

JOB_CLASS_SQL = """(CASE upper(trim(job_type))
      WHEN 'A1' THEN 'major_alteration' WHEN 'A2' THEN 'minor_alteration' WHEN 'A3' THEN 'minor_alteration'
      WHEN 'NB' THEN 'new_building' WHEN 'DM' THEN 'demolition' END)"""

SHORT_KEY_SQL = """(CAST(CAST(substr(geoid, 6, 4) AS INTEGER) AS VARCHAR)
      || CASE WHEN substr(geoid, 10, 2) = '00' THEN '' ELSE substr(geoid, 10, 2) END)"""

PERMIT_CTES = f"""
distinct_permits AS (
  SELECT * FROM permit_filings QUALIFY row_number() OVER (PARTITION BY permit_id) = 1
),
cleaned AS (
  SELECT permit_id, {BOROUGH_SQL} AS borough, census_tract, bin, upper(trim(job_type)) AS job_type,
         {JOB_CLASS_SQL} AS job_class, upper(trim(filing_status)) AS filing_status,
         {parse_date_sql('filing_date')} AS filing_date, {parse_date_sql('issuance_date')} AS issuance_date,
         loaded_at
  FROM distinct_permits
),
classified AS (
  SELECT *, CAST(year(filing_date) AS INTEGER) AS year FROM cleaned
  WHERE job_class IS NOT NULL AND filing_date IS NOT NULL
),
tracts AS (
  SELECT geoid AS geoid2010, substr(geoid, 3, 3) AS county, {SHORT_KEY_SQL} AS short_key FROM tract_zones
),
tract_keys AS (
  SELECT t.*, m.matches FROM tracts t
  JOIN (SELECT county, short_key, count(*) AS matches FROM tracts GROUP BY county, short_key) m
    USING (county, short_key)
),
counties(borough, county) AS (
  VALUES ('BRONX', '005'), ('MANHATTAN', '061'), ('BROOKLYN', '047'), ('QUEENS', '081'), ('STATEN ISLAND', '085')
)"""


def placed_sql(source: str) -> str:
    """Rows of ``source`` joined to every tract their borough and short key name."""
    return f"""
  SELECT s.*, k.geoid2010, k.matches > 1 AS ambiguous
  FROM {source} s
  JOIN counties c ON c.borough = s.borough
  JOIN tract_keys k ON k.county = c.county
   AND k.short_key = CASE WHEN regexp_full_match(trim(s.census_tract), '[0-9]+')
                          THEN regexp_replace(trim(s.census_tract), '^0+([0-9])', '\\1') END"""


ACTIVITY_CTES = PERMIT_CTES + f""",
placed AS ({placed_sql("(SELECT * FROM classified WHERE year = 2000 OR year BETWEEN 2009 AND 2019)")}),
completions AS (
  SELECT centract10 AS geoid2010, CAST(r.y AS INTEGER) AS year,
         CASE r.y WHEN 2010 THEN comp2010 WHEN 2011 THEN comp2011 WHEN 2012 THEN comp2012 WHEN 2013 THEN comp2013
                  WHEN 2014 THEN comp2014 WHEN 2015 THEN comp2015 WHEN 2016 THEN comp2016 WHEN 2017 THEN comp2017
                  WHEN 2018 THEN comp2018 WHEN 2019 THEN comp2019 END AS net_new_units
  FROM unit_completions, range(2010, 2020) r(y)
),
activity AS (
  SELECT a.*, c.net_new_units FROM (
    SELECT geoid2010, year,
           count(*) FILTER (WHERE job_class = 'new_building' AND filing_status = 'INITIAL') AS new_const,
           count(*) FILTER (WHERE job_class = 'demolition') AS demolitions,
           count(*) FILTER (WHERE job_class IN ('major_alteration', 'minor_alteration')
                             OR filing_status = 'RENEWAL') AS alts_and_rnwls
    FROM placed GROUP BY geoid2010, year
  ) a LEFT JOIN completions c USING (geoid2010, year)
),
design AS (
  SELECT a.*, z.gea,
         CASE WHEN year < 2010 THEN 'Pre' WHEN year < 2017 THEN 'Post1' ELSE 'Post2' END AS period,
         CASE WHEN year < 2010 THEN 0 ELSE 1 END AS time,
         CASE WHEN z.gea IN (1, 2) THEN 1 WHEN z.gea IS NOT NULL THEN 0 END AS treatment
  FROM activity a LEFT JOIN tract_zones z ON z.geoid = a.geoid2010
),
yearly AS (
  SELECT year, treatment, avg(alts_and_rnwls) AS mean_alts, avg(new_const) AS mean_new_const, count(*) AS rows
  FROM design WHERE treatment IS NOT NULL GROUP BY year, treatment
)"""

CLASSIFY_PERMITS = f"""WITH {PERMIT_CTES}
SELECT permit_id, job_class, filing_date, year, filing_status FROM classified"""

RESOLVE_SHORT_KEYS = f"""WITH {PERMIT_CTES},
placed AS ({placed_sql("cleaned")})
SELECT DISTINCT permit_id, geoid2010, ambiguous FROM placed"""

SHORT_KEY_COLLISIONS = f"""WITH {PERMIT_CTES}
SELECT county, short_key, count(*) AS tracts, list(geoid2010 ORDER BY geoid2010) AS geoids
FROM tracts GROUP BY county, short_key HAVING count(*) >= 2"""

COMPLETIONS_BY_YEAR = f"""WITH {ACTIVITY_CTES}
SELECT geoid2010, year, net_new_units FROM completions"""

PERMIT_ACTIVITY = f"""WITH {ACTIVITY_CTES}
SELECT geoid2010, year, new_const, demolitions, alts_and_rnwls, net_new_units FROM activity"""

PERMIT_COUNT_TABLE = f"""WITH {ACTIVITY_CTES}
SELECT borough, geoid2010, year, job_class, filing_status, count(DISTINCT permit_id) AS permits
FROM placed GROUP BY borough, geoid2010, year, job_class, filing_status"""

ACTIVITY_YEAR_SHARES = f"""WITH {ACTIVITY_CTES},
totals AS (SELECT year, sum(new_const) AS c, sum(demolitions) AS d, sum(net_new_units) AS u
           FROM activity GROUP BY year)
SELECT a.geoid2010, a.year, a.new_const / NULLIF(t.c, 0) AS cnstprop, a.demolitions / NULLIF(t.d, 0) AS demoprop,
       a.net_new_units / NULLIF(t.u, 0) AS newhhprop
FROM activity a JOIN totals t USING (year)"""

TOP_BUILDINGS_PER_TRACT = f"""WITH {PERMIT_CTES},
placed AS ({placed_sql("cleaned")}),
per_bin AS (SELECT geoid2010, bin, count(DISTINCT permit_id) AS filings FROM placed GROUP BY geoid2010, bin)
SELECT geoid2010, bin, filings FROM per_bin
QUALIFY filings = max(filings) OVER (PARTITION BY geoid2010)"""

LATE_PERMIT_REPORT = f"""WITH {PERMIT_CTES}
SELECT CAST(year(filing_date) AS INTEGER) AS year, count(*) AS permits,
       count(*) FILTER (WHERE loaded_at > CAST(filing_date + INTERVAL 365 DAY AS TIMESTAMP)) AS late,
       count(*) FILTER (WHERE loaded_at > CAST(filing_date + INTERVAL 365 DAY AS TIMESTAMP)) / count(*) AS late_share
FROM cleaned WHERE filing_date IS NOT NULL GROUP BY 1"""

PERMIT_ISSUE_LAG_HISTOGRAM = f"""WITH {PERMIT_CTES},
lags AS (SELECT job_class, CAST(issuance_date - filing_date AS DOUBLE) AS lag FROM classified
         WHERE issuance_date IS NOT NULL),
width AS (SELECT (max(lag) - min(lag)) / 29 AS w FROM lags),
binned AS (SELECT job_class, CAST(ceil(lag / NULLIF(w, 0) - 0.5) AS INTEGER) AS bin, w FROM lags, width),
counts AS (SELECT job_class, bin, any_value(w) AS w, count(*) AS count FROM binned GROUP BY job_class, bin)
SELECT job_class, bin, bin * w AS center, count, count / sum(count) OVER (PARTITION BY job_class) AS share
FROM counts"""

DID_DESIGN = f"""WITH {ACTIVITY_CTES}
SELECT geoid2010, year, gea, period, time, treatment, time * treatment AS did, year - 2009 AS time_c FROM design"""

GROUP_MEANS_BY_YEAR = f"""WITH {ACTIVITY_CTES}
SELECT year, treatment, mean_alts, mean_new_const, rows FROM yearly"""

CONTROL_GROWTH = f"""WITH {ACTIVITY_CTES},
p AS (SELECT treatment, avg(mean_alts) FILTER (WHERE year < 2010) AS pre,
             avg(mean_alts) FILTER (WHERE year >= 2010 AND year < 2017) AS post1
      FROM yearly GROUP BY treatment)
SELECT treatment, pre, post1, (post1 - pre) / NULLIF(pre, 0) AS growth FROM p"""

PERMIT_LOSSES = f"""WITH {PERMIT_CTES},
placed AS ({placed_sql("cleaned")}),
fates AS (
  SELECT borough, CASE WHEN permit_id NOT IN (SELECT permit_id FROM placed) THEN 'no_tract'
                       WHEN job_class IS NULL THEN 'no_job_class' WHEN filing_date IS NULL THEN 'no_date'
                       WHEN year(filing_date) = 2000 OR year(filing_date) BETWEEN 2009 AND 2019 THEN 'kept'
                       ELSE 'other_year' END AS fate
  FROM cleaned
)
SELECT borough, fate, count(*) AS permits, count(*) / sum(count(*)) OVER (PARTITION BY borough) AS share
FROM fates GROUP BY borough, fate"""

# DuckDB has no normal distribution, so the p-value is left out here.
PARALLEL_TRENDS = f"""WITH {PERMIT_CTES},
placed AS ({placed_sql("(SELECT * FROM classified WHERE job_class = 'new_building' AND filing_status = 'INITIAL')")}),
counts AS (
  SELECT z.geoid, coalesce(z.gea IN (1, 2), false) AS treated, y.year, count(p.permit_id) AS n
  FROM tract_zones z CROSS JOIN range(2000, 2020) y(year)
  LEFT JOIN placed p ON p.geoid2010 = z.geoid AND p.year = y.year GROUP BY ALL
),
changes AS (
  SELECT a.year, a.treated, a.n - b.n AS change FROM counts a JOIN counts b USING (geoid)
  WHERE b.year = 2009 AND a.year <> 2009
)
SELECT CAST(year AS INTEGER) AS year, avg(change) FILTER (WHERE treated) AS treated_change,
       avg(change) FILTER (WHERE NOT treated) AS control_change,
       avg(change) FILTER (WHERE treated) - avg(change) FILTER (WHERE NOT treated) AS gap,
       sqrt(var_samp(change) FILTER (WHERE treated) / count(*) FILTER (WHERE treated)
            + var_samp(change) FILTER (WHERE NOT treated) / count(*) FILTER (WHERE NOT treated)) AS std_err
FROM changes GROUP BY year"""

ZONE_SPILLOVER = f"""WITH {ACTIVITY_CTES},
polygons AS (SELECT geoid, coalesce(gea IN (1, 2), false) AS zoned, unnest(geometry) AS polygon FROM tract_zones),
rings AS (SELECT geoid, zoned, unnest(polygon) AS ring FROM polygons),
points AS (SELECT geoid, zoned, unnest(ring) AS p FROM rings),
corners AS (SELECT DISTINCT geoid, zoned, round(p.x, 6) AS x, round(p.y, 6) AS y FROM points),
bordering AS (SELECT DISTINCT a.geoid FROM corners a JOIN corners b ON a.x = b.x AND a.y = b.y AND b.zoned)
SELECT year, CASE WHEN z.gea IN (1, 2) THEN 'zoned' WHEN b.geoid IS NOT NULL THEN 'bordering' ELSE 'distant' END AS ring,
       count(*) AS tract_years, avg(new_const) AS mean_new_const, avg(demolitions) AS mean_demolitions,
       avg(alts_and_rnwls) AS mean_alts
FROM activity JOIN tract_zones z ON z.geoid = geoid2010 LEFT JOIN bordering b ON b.geoid = geoid2010
GROUP BY ALL"""

STATEMENTS = {
    "zone_spillover": ZONE_SPILLOVER,
    "permit_losses": PERMIT_LOSSES,
    "classify_permits": CLASSIFY_PERMITS,
    "resolve_short_keys": RESOLVE_SHORT_KEYS,
    "short_key_collisions": SHORT_KEY_COLLISIONS,
    "completions_by_year": COMPLETIONS_BY_YEAR,
    "permit_activity": PERMIT_ACTIVITY,
    "permit_count_table": PERMIT_COUNT_TABLE,
    "activity_year_shares": ACTIVITY_YEAR_SHARES,
    "top_buildings_per_tract": TOP_BUILDINGS_PER_TRACT,
    "late_permit_report": LATE_PERMIT_REPORT,
    "permit_issue_lag_histogram": PERMIT_ISSUE_LAG_HISTOGRAM,
    "did_design": DID_DESIGN,
    "group_means_by_year": GROUP_MEANS_BY_YEAR,
    "control_growth": CONTROL_GROWTH,
}
