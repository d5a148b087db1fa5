"""Reference SQL (DuckDB) for the single-geometry filters."""

from pointgrid.boxes import LARGE_BOX, MID_BOX, SMALL_BOX
from pointgrid.functions import duck_sql as d
from pointgrid.sources.schemas import TRIP_COLUMNS

_T = ", ".join(f"t.{c}" for c in TRIP_COLUMNS)


def _lit(text: str | None) -> str:
    return "CAST(NULL AS VARCHAR)" if text is None else "'" + text.replace("'", "''") + "'"


def box_filter_sql(geom_sql: str) -> str:
    """Trips in the closed envelope of a geometry text expression."""
    return f"""
WITH e AS (SELECT {d.envelope_cols(geom_sql)})
SELECT {_T} FROM yellow_trips t, e
WHERE t.pickup_longitude BETWEEN e.xmin AND e.xmax AND t.pickup_latitude BETWEEN e.ymin AND e.ymax
"""


def grid_filter_sql(geom_sql: str) -> str:
    """Trips whose cell at the geometry's level lies in its cover (a rectangle of cells)."""
    q = "c.q"
    return f"""
WITH e AS (SELECT {d.envelope_cols(geom_sql)}),
l AS (SELECT *, {d.level_case(d.great_circle('xmin', 'ymin', 'xmax', 'ymax'))} AS level FROM e),
b AS (SELECT *, {d.quad_of('level')} AS q FROM l
      WHERE level IS NOT NULL AND {d.inside_world('xmin', 'ymin', 'xmax', 'ymax')}),
c AS (SELECT q, {d.grid_x('xmin', 'q')} AS gx0, {d.grid_x('xmax', 'q')} AS gx1,
             {d.grid_y('ymin', 'q')} AS gy0, {d.grid_y('ymax', 'q')} AS gy1 FROM b)
SELECT {_T} FROM yellow_trips t, c
WHERE {d.valid('t.pickup_longitude', 't.pickup_latitude')}
  AND {d.grid_x('t.pickup_longitude', q)} BETWEEN c.gx0 AND c.gx1
  AND {d.grid_y('t.pickup_latitude', q)} BETWEEN c.gy0 AND c.gy1
"""


# Strategy 1 with the three benchmark boxes and POINT(0 0).
BOX_FILTER_MID_SQL = box_filter_sql(_lit(MID_BOX))
BOX_FILTER_SMALL_SQL = box_filter_sql(_lit(SMALL_BOX))
BOX_FILTER_LARGE_SQL = box_filter_sql(_lit(LARGE_BOX))
BOX_FILTER_POINT_SQL = box_filter_sql(_lit("POINT(0 0)"))
# Strategy 2 with the three benchmark boxes.
GRID_FILTER_MID_SQL = grid_filter_sql(_lit(MID_BOX))
GRID_FILTER_SMALL_SQL = grid_filter_sql(_lit(SMALL_BOX))
GRID_FILTER_LARGE_SQL = grid_filter_sql(_lit(LARGE_BOX))

# Box filter on the rectangle of the zone with the most pickups (by the feed's zone id).
ZONE_BOX_FILTER_HOTTEST_SQL = f"""
WITH hot AS (SELECT pu_location_id AS id FROM yellow_trips WHERE pu_location_id IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
zr AS (SELECT objectid, location_id, {d.envelope_cols('the_geom')} FROM taxi_zones),
z AS (SELECT arg_min_null({d.rectangle('xmin', 'ymin', 'xmax', 'ymax')}, objectid) AS bbox
      FROM zr, hot WHERE zr.location_id = hot.id)
SELECT * FROM ({box_filter_sql('(SELECT bbox FROM z)')})
"""
