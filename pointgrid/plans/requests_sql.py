"""Reference SQL (DuckDB, over the source tables as views) for the request jobs."""

from pointgrid.functions import duck_sql as d
from pointgrid.plans.zones_sql import ZONES_BY_LOCATION_SQL

_OWN = "CASE WHEN lower(trim(request_kind)) IN ('zone', 'random_zone') THEN NULL ELSE query_geom END"
_ENV = f"SELECT request_id, {d.envelope_cols(_OWN)} FROM geo_requests"

# Bounding box of every request's own query text.
REQUEST_ENVELOPES_SQL = _ENV

_LEVELS = f"""
SELECT request_id, xmin, ymin, xmax, ymax, diag AS diagonal_m, {d.level_case('diag')} AS level
FROM (SELECT *, {d.great_circle('xmin', 'ymin', 'xmax', 'ymax')} AS diag FROM ({_ENV}))
"""

# Diagonal and grid level of every request.
BEST_LEVEL_SQL = f"SELECT request_id, diagonal_m, level FROM ({_LEVELS})"

_BOUNDS = f"""
SELECT request_id, level, q,
       {d.grid_x('xmin', 'q')} AS gx0, {d.grid_x('xmax', 'q')} AS gx1,
       {d.grid_y('ymin', 'q')} AS gy0, {d.grid_y('ymax', 'q')} AS gy1
FROM (SELECT *, {d.quad_of('level')} AS q FROM ({_LEVELS}))
WHERE level IS NOT NULL AND xmin <= xmax AND ymin <= ymax AND {d.inside_world('xmin', 'ymin', 'xmax', 'ymax')}
"""

# Cells covering every request's envelope at its own level.
COVER_CELLS_SQL = f"""
SELECT request_id, level, {d.cell_from_grid('gx', 'gy', 'q')} AS cell
FROM (SELECT request_id, level, q, gx, unnest(range(gy0, gy1 + 1)) AS gy
      FROM (SELECT request_id, level, q, unnest(range(gx0, gx1 + 1)) AS gx, gy0, gy1 FROM ({_BOUNDS})))
"""

# The zone rectangle answering every zone request.
PICK_ZONE_SQL = f"""
SELECT r.request_id, z.objectid, z.bbox
FROM geo_requests r LEFT JOIN ({ZONES_BY_LOCATION_SQL}) z ON r.location_id = z.location_id
WHERE lower(trim(r.request_kind)) = 'zone'
"""

_RESOLVED = f"""
SELECT r.request_id, CASE WHEN lower(trim(r.request_kind)) = 'zone' THEN z.bbox ELSE r.query_geom END AS geom
FROM geo_requests r LEFT JOIN ({ZONES_BY_LOCATION_SQL}) z
  ON lower(trim(r.request_kind)) = 'zone' AND r.location_id = z.location_id
WHERE lower(trim(r.request_kind)) <> 'random_zone'
"""

# Trips in the box of every request's resolved geometry (random-zone requests left out).
REQUEST_MATCH_COUNTS_SQL = f"""
WITH e AS (SELECT request_id, {d.envelope_cols('geom')} FROM ({_RESOLVED}))
SELECT e.request_id, count(t.pickup_longitude) AS n_trips
FROM e LEFT JOIN yellow_trips t
  ON t.pickup_longitude BETWEEN e.xmin AND e.xmax AND t.pickup_latitude BETWEEN e.ymin AND e.ymax
GROUP BY e.request_id
"""
