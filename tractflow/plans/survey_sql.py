"""DuckDB statements of what the store-survey jobs return, over views named like the input tables."""

from __future__ import annotations

from tractflow.operators.survey import (
    CHAINS, IDS, LAYOUT, MEALS, OBSERVATIONS, REGION_NAMES, REGIONS, STATES, STATUSES, WAVE_FIELDS,
)


def _token(name: str) -> str:
    i = LAYOUT.index(name) + 1
    return f"TRY_CAST(string_split_regex(trim(raw), '\\s+')[{i}] AS DOUBLE)"


def _whole(x: str) -> str:
    return f"(CASE WHEN {x} = floor({x}) THEN TRY_CAST({x} AS INTEGER) END)"


PARSED = f"""parsed AS (
  SELECT line_no, {", ".join(f"{_token(n)} AS {n}" for n in LAYOUT)} FROM store_survey_lines
)"""

REGION_SQL = "CASE " + " ".join(f"WHEN {r} = 1 THEN '{r}'" for r in REGIONS) + " END"


def _wave(w: int, suffix: str) -> str:
    fields = ", ".join(f"{f}{suffix} AS {f}" for f in WAVE_FIELDS)
    return (f"SELECT line_no, {w} AS wave, {', '.join(_whole(c) + ' AS ' + c for c in IDS)}, {REGION_SQL} AS region, "
            f"{fields}, empft{suffix} + nmgrs{suffix} + 0.5 * emppt{suffix} AS fte FROM parsed")


WAVES_CTES = f"""{PARSED},
waves AS ({_wave(1, '')} UNION ALL {_wave(2, '2')}),
means AS (
  SELECT state, wave, avg(fte) AS fte_mean, count(fte) AS stores FROM waves WHERE state IN (0, 1) GROUP BY state, wave
)"""

STORE_WAVES = f"""WITH {WAVES_CTES}
SELECT line_no, wave, sheet, chain, co_owned, state, region, empft, emppt, nmgrs, wage_st, hrsopen, fte FROM waves"""

STORE_SURVEY_DID = f"""WITH {WAVES_CTES}
SELECT state, wave, fte_mean, stores FROM means"""

DID_MEANS = f"""WITH {WAVES_CTES},
cells AS (
  SELECT max(fte_mean) FILTER (WHERE state = 0 AND wave = 1) AS before_0,
         max(fte_mean) FILTER (WHERE state = 0 AND wave = 2) AS after_0,
         max(fte_mean) FILTER (WHERE state = 1 AND wave = 1) AS before_1,
         max(fte_mean) FILTER (WHERE state = 1 AND wave = 2) AS after_1
  FROM means
)
SELECT before_0, after_0, before_1, after_1, before_1 - (before_0 - after_0) AS counterfactual,
       after_1 - (before_1 - (before_0 - after_0)) AS effect
FROM cells"""

STORE_CHAIN_SHARES = f"""WITH {WAVES_CTES},
chains AS (SELECT DISTINCT chain FROM waves WHERE wave = 1 AND chain IS NOT NULL AND state IN (0, 1)),
cells AS (
  SELECT c.chain, s.state, count(w.line_no) AS stores
  FROM chains c CROSS JOIN (VALUES (0), (1)) s(state)
  LEFT JOIN waves w ON w.wave = 1 AND w.chain = c.chain AND w.state = s.state
  GROUP BY c.chain, s.state
)
SELECT chain, state, stores, stores / NULLIF(sum(stores) OVER (PARTITION BY state), 0) AS share FROM cells"""

STORE_SUMMARY = f"""WITH {WAVES_CTES},
long AS (
  SELECT w.wave, w.state, v.variable, CASE v.variable WHEN 'fte' THEN fte WHEN 'pct_fte' THEN 100 * empft / NULLIF(fte, 0)
         WHEN 'wage_st' THEN wage_st ELSE hrsopen END AS value
  FROM waves w CROSS JOIN (VALUES ('fte'), ('pct_fte'), ('wage_st'), ('hrsopen')) v(variable)
)
SELECT wave, variable, avg(value) FILTER (WHERE state = 1) AS state_1, avg(value) FILTER (WHERE state = 0) AS state_0
FROM long GROUP BY wave, variable"""

STARTING_WAGE_HISTOGRAM = f"""WITH {WAVES_CTES},
wages AS (SELECT wave, state, wage_st FROM waves WHERE state IN (0, 1) AND wage_st IS NOT NULL),
widths AS (SELECT wave, (max(wage_st) - min(wage_st)) / 22 AS w FROM wages GROUP BY wave),
bins AS (SELECT wave, state, w, CAST(ceil((wage_st - 1e-9) / w - 0.5) AS INTEGER) AS bin FROM wages JOIN widths USING (wave))
SELECT wave, state, bin, bin * w AS center, count(*) AS stores,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY wave, state) AS percent
FROM bins GROUP BY wave, state, bin, w"""



def _label(code: str, names: dict, other: str | None = None) -> str:
    rest = f"WHEN {code} IS NOT NULL THEN '{other}'" if other else ""
    return f"CASE {' '.join(f'WHEN {code} = {k} THEN {chr(39)}{v}{chr(39)}' for k, v in names.items())} {rest} END"


def _observation(w: int, suffix: str) -> str:
    def late(x: str) -> str:
        return x if w == 2 else "NULL"

    day = "TRY_CAST(try_strptime('19' || lpad(CAST(CAST(date2 AS INTEGER) AS VARCHAR), 6, '0'), '%Y%m%d') AS DATE)"
    return f"""
SELECT line_no, '{OBSERVATIONS[w]}' AS observation, id AS sheet, coalesce(count(id) OVER (PARTITION BY id) > 1, false) AS sheet_repeated,
       {_label('chain', CHAINS)} AS chain, {_label('co_owned', {1: 'yes'}, 'no')} AS co_owned, {_label('state', STATES)} AS state,
       CASE {' '.join(f"WHEN {r} = 1 THEN '{name}'" for r, name in REGION_NAMES.items())} END AS region,
       {', '.join(f'{f}{suffix} AS {f}' for f in WAVE_FIELDS)}, empft{suffix} + nmgrs{suffix} + 0.5 * emppt{suffix} AS fte,
       {_label('meals' + suffix, MEALS)} AS meals, {_label('bonus' + suffix, {1: 'yes'}, 'no')} AS bonus,
       {_label('special' + suffix, {1: 'yes'}, 'no')} AS special, {late(_label('status2', STATUSES))} AS status,
       {late(_label('type2', {1: 'phone'}, 'personal'))} AS type, CAST({late(day)} AS DATE) AS date
FROM mended"""


STORE_DATASET = f"""WITH {PARSED},
ids AS (SELECT *, {_whole('sheet')} AS old FROM parsed),
mended AS (
  SELECT *, CASE WHEN old = 407 AND chain = 4 AND (SELECT count(*) FROM ids WHERE old = 407) > 1 THEN 408 ELSE old END AS id
  FROM ids
)
{_observation(1, '')} UNION ALL {_observation(2, '2')}"""

STATEMENTS = {
    "store_dataset": STORE_DATASET,
    "store_summary": STORE_SUMMARY,
    "starting_wage_histogram": STARTING_WAGE_HISTOGRAM,
    "store_waves": STORE_WAVES,
    "store_survey_did": STORE_SURVEY_DID,
    "did_means": DID_MEANS,
    "store_chain_shares": STORE_CHAIN_SHARES,
}
