"""Reference SQL (DuckDB, over the source tables as views) for the zone jobs."""

from pointgrid.functions import duck_sql as d

_ENV = f"SELECT *, {d.envelope_cols('the_geom')} FROM taxi_zones"

# Bounding box of every zone outline.
ZONE_ENVELOPES_SQL = f"SELECT objectid, xmin, ymin, xmax, ymax FROM ({_ENV})"

# Every coordinate pair of every outline, numbered from 1 in text order.
ZONE_VERTICES_SQL = f"""
SELECT objectid, CAST(unnest(generate_series(1, len(xs))) AS INTEGER) AS vertex_no, unnest(xs) AS x, unnest(ys) AS y
FROM (SELECT objectid, {d.xs('the_geom')} AS xs, {d.ys('the_geom')} AS ys FROM taxi_zones)
WHERE len(xs) > 0
"""

# The stored zone table: attributes, outline and its 7-decimal bounding rectangle.
ZONE_TABLE_SQL = f"""
SELECT objectid, zone, location_id, borough, the_geom, {d.rectangle('xmin', 'ymin', 'xmax', 'ymax')} AS bbox
FROM ({_ENV})
"""

_DIAG = f"SELECT *, {d.great_circle('xmin', 'ymin', 'xmax', 'ymax')} AS diagonal_distance FROM ({_ENV})"

# Great-circle length of each zone's envelope diagonal with the zone's attributes.
ZONE_DIAGONALS_SQL = f"SELECT objectid, zone, location_id, borough, diagonal_distance FROM ({_DIAG})"

# The zone with the longest envelope diagonal (ties to the lower objectid).
WIDEST_ZONE_SQL = f"""
SELECT CAST(1 AS INTEGER) AS rank, objectid, zone, diagonal_distance FROM ({_DIAG})
WHERE diagonal_distance IS NOT NULL ORDER BY diagonal_distance DESC, objectid LIMIT 1
"""

# Diagonal and grid level of every zone's envelope.
ZONE_LEVELS_SQL = f"""
SELECT objectid, diagonal_distance AS diagonal_m, {d.level_case('diagonal_distance')} AS level FROM ({_DIAG})
"""

# One row per location id: the lowest objectid's rectangle.
ZONES_BY_LOCATION_SQL = f"""
SELECT location_id, min(objectid) AS objectid, arg_min_null(bbox, objectid) AS bbox FROM ({ZONE_TABLE_SQL}) GROUP BY location_id
"""
