"""DuckDB statements of what the boundary jobs return, over views named like the input tables."""

from __future__ import annotations

ZONE_BOUNDARIES = """
SELECT geoid, boro, coalesce(gea, 0) AS gea, area_mi, geometry FROM tract_zones"""

TYPOLOGY_COMPARISON = """
SELECT typology, count(*) AS all_tracts,
       CASE WHEN count(*) FILTER (WHERE gea IN (1, 2)) > 0 THEN count(*) FILTER (WHERE gea IN (1, 2)) END
         AS zoned_tracts
FROM tract_zones GROUP BY typology"""

DISSOLVE_BY_TYPOLOGY = """
WITH rings AS (
  SELECT typology, unnest(flatten(geometry)) AS ring FROM tract_zones
),
edges AS (
  SELECT typology, ring[i] AS a, ring[i + 1] AS b
  FROM rings, range(1, CAST(len(ring) AS BIGINT)) r(i)
),
ordered AS (
  SELECT typology,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN a ELSE b END AS lo,
         CASE WHEN a.x < b.x OR (a.x = b.x AND a.y <= b.y) THEN b ELSE a END AS hi
  FROM edges
),
outline AS (
  SELECT typology, lo.x AS x1, lo.y AS y1, hi.x AS x2, hi.y AS y2 FROM ordered
  GROUP BY typology, lo.x, lo.y, hi.x, hi.y HAVING count(*) = 1
),
counts AS (SELECT typology, count(*) AS tracts FROM tract_zones GROUP BY typology)
SELECT o.typology, x1, y1, x2, y2, c.tracts
FROM outline o LEFT JOIN counts c ON o.typology IS NOT DISTINCT FROM c.typology"""

# Statements whose results are flat enough to compare by value hash; the nested-geometry
# statement ZONE_BOUNDARIES is compared in the tests by structure instead.
STATEMENTS = {
    "typology_comparison": TYPOLOGY_COMPARISON,
    "dissolve_by_typology": DISSOLVE_BY_TYPOLOGY,
}
