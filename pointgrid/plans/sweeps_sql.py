"""Reference SQL (DuckDB, over the source tables as views) for the sweeps and counts."""

from pointgrid.boxes import MID_BOX
from pointgrid.functions import duck_sql as d
from pointgrid.plans.zones_sql import ZONE_TABLE_SQL

_BOXES = f"""
SELECT z.objectid, z.location_id, b.xmin, b.ymin, b.xmax, b.ymax, {d.level_case(d.great_circle('r.xmin', 'r.ymin', 'r.xmax', 'r.ymax'))} AS level
FROM ({ZONE_TABLE_SQL}) z,
     LATERAL (SELECT {d.envelope_cols('z.bbox')}) b,
     LATERAL (SELECT {d.envelope_cols('z.the_geom')}) r
"""

_COVER = f"""
SELECT objectid, location_id, xmin, ymin, xmax, ymax, level, q,
       {d.grid_x('xmin', 'q')} AS gx0, {d.grid_x('xmax', 'q')} AS gx1,
       {d.grid_y('ymin', 'q')} AS gy0, {d.grid_y('ymax', 'q')} AS gy1
FROM (SELECT *, {d.quad_of('level')} AS q FROM ({_BOXES}))
WHERE xmin IS NOT NULL AND level IS NOT NULL AND {d.inside_world('xmin', 'ymin', 'xmax', 'ymax')}
"""

_IN_BOX = "t.pickup_longitude BETWEEN z.xmin AND z.xmax AND t.pickup_latitude BETWEEN z.ymin AND z.ymax"
_IN_COVER = (
    f"{d.valid('t.pickup_longitude', 't.pickup_latitude')} AND {d.grid_x('t.pickup_longitude', 'z.q')} BETWEEN z.gx0 AND z.gx1"
    f" AND {d.grid_y('t.pickup_latitude', 'z.q')} BETWEEN z.gy0 AND z.gy1"
)

# Every (zone, trip) pair with the pickup in the zone's rectangle.
ZONE_SWEEP_SQL = f"""
SELECT z.objectid, t.trip_id, t.pickup_longitude, t.pickup_latitude
FROM ({_BOXES}) z JOIN yellow_trips t ON {_IN_BOX}
"""

# Trips per zone rectangle, with repeats and as distinct trip ids.
ZONE_SWEEP_COUNTS_SQL = f"""
SELECT z.objectid, z.location_id, count(t.trip_id) AS n_trips, count(DISTINCT t.trip_id) AS n_distinct_trips
FROM ({_BOXES}) z LEFT JOIN yellow_trips t ON {_IN_BOX}
GROUP BY z.objectid, z.location_id
"""

# Cells covering every zone's rectangle at the zone's own level.
ZONE_COVER_CELLS_SQL = f"""
SELECT objectid, level, {d.cell_from_grid('gx', 'gy', 'q')} AS cell
FROM (SELECT objectid, level, q, gx, unnest(range(gy0, gy1 + 1)) AS gy
      FROM (SELECT objectid, level, q, unnest(range(gx0, gx1 + 1)) AS gx, gy0, gy1 FROM ({_COVER})))
"""

# Strategy 2 for every zone: (zone, trip) pairs in the zone's cover cells.
ZONE_GRID_SWEEP_SQL = f"""
SELECT z.objectid, t.trip_id FROM ({_COVER}) z JOIN yellow_trips t ON {_IN_COVER}
"""

# Row counts of both strategies for every zone.
STRATEGY_COMPARISON_SQL = f"""
WITH b AS (SELECT z.objectid, count(t.trip_id) AS n FROM ({_BOXES}) z JOIN yellow_trips t ON {_IN_BOX} GROUP BY 1),
g AS (SELECT z.objectid, count(*) AS n, count(*) FILTER (WHERE {_IN_BOX}) AS e
      FROM ({_COVER}) z JOIN yellow_trips t ON {_IN_COVER} GROUP BY 1)
SELECT z.objectid, z.level, coalesce(b.n, 0) AS box_rows, coalesce(g.n, 0) AS grid_rows, coalesce(g.e, 0) AS exact_rows
FROM ({_BOXES}) z LEFT JOIN b ON z.objectid = b.objectid LEFT JOIN g ON z.objectid = g.objectid
"""

# Trips per level-12 pickup cell.
CELL_COUNTS_SQL = f"""
SELECT CAST(12 AS BIGINT) AS level, cell, count(*) AS n_trips
FROM (SELECT {d.cell_at(d.finest_cell('pickup_longitude', 'pickup_latitude'), 12)} AS cell FROM yellow_trips)
WHERE cell IS NOT NULL GROUP BY cell
"""


def box_count_bounds_sql(geom: str) -> str:
    """Lower and upper bound of a box's trip count from the cells meeting / inside it."""
    g = "'" + geom.replace("'", "''") + "'"
    return f"""
WITH e AS (SELECT {d.envelope_cols(g)}),
l AS (SELECT *, {d.level_case(d.great_circle('xmin', 'ymin', 'xmax', 'ymax'))} AS level FROM e),
c AS (SELECT *, {d.quad_of('level')} AS q FROM l),
k AS (SELECT c.*, {d.grid_x('xmin', 'q')} AS gx0, {d.grid_x('xmax', 'q')} AS gx1,
             {d.grid_y('ymin', 'q')} AS gy0, {d.grid_y('ymax', 'q')} AS gy1, 360.0 / pow(2.0, q) AS size FROM c),
p AS (SELECT k.*, {d.grid_x('t.pickup_longitude', 'k.q')} AS gx, {d.grid_y('t.pickup_latitude', 'k.q')} AS gy
      FROM yellow_trips t, k WHERE {d.valid('t.pickup_longitude', 't.pickup_latitude')})
SELECT (SELECT level FROM l) AS level,
       coalesce(sum(CASE WHEN gx * size - 180.0 >= xmin + 1e-9 AND (gx * size - 180.0) + size <= xmax - 1e-9
                          AND gy * size - 90.0 >= ymin + 1e-9 AND (gy * size - 90.0) + size <= ymax - 1e-9 THEN 1 ELSE 0 END), 0) AS lower,
       count(*) AS upper
FROM p WHERE gx BETWEEN gx0 AND gx1 AND gy BETWEEN gy0 AND gy1
"""


# Bounds of the trip count of the city-sized benchmark box.
BOX_COUNT_BOUNDS_MID_SQL = box_count_bounds_sql(MID_BOX)
