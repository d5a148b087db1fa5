"""SQL surface: the filters and their helpers as SQL functions.

After ``register_functions`` a user can write, with named parameters,

    SELECT * FROM filter_trips(:query_geom) LIMIT :row_limit

The functions are temporary SQL functions with expression bodies, so Spark
inlines them into the caller's plan: with a literal geometry the envelope folds
to constants and the box predicate reaches the Parquet scan, as in the
DataFrame API. Scalar helpers: ``extract_coords``, ``envelope``,
``great_circle_distance``, ``best_level``, ``test_geom``; table functions:
``filter_trips`` (Strategy 1) and ``filter_trips_grid`` (Strategy 2).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointgrid.functions.distance import EARTH_RADIUS_M
from pointgrid.functions.grid import FINEST, INDEX_LEVELS, QUAD_LEVELS
from pointgrid.functions.wkt import PAIR
from pointgrid.operators.limits import take_rows
from pointgrid.plans.levels import level_sql_case
from pointgrid.sources.schemas import TRIP_COLUMNS

# Views the table functions read.
POINT_VIEW = "pointgrid_trips"
INDEX_VIEW = "pointgrid_trips_indexed"
ZONE_VIEW = "pointgrid_zones"
LEVEL_VIEW = "pointgrid_grid_levels"
# Largest row limit left to SQL's LIMIT, which sends its rows through one task.
MAX_PAGE_ROWS = 100_000


def _spread_sql(v: str) -> str:
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = f"((({v}) | shiftleft({v}, {shift})) & {mask}L)"
    return v


_HAV = (
    "(pow(sin((radians(y2) - radians(y1)) / 2), 2)"
    " + cos(radians(y1)) * cos(radians(y2)) * pow(sin((radians(x2) - radians(x1)) / 2), 2))"
)


def cell_ranges_sql(cell: str, geom: str) -> str:
    """A test that every finest cell in the cover of a geometry passes, and few others: up to four ranges of ids.

    With a literal geometry the ranges fold to constants, so they reach the Parquet scan of the clustered table. The
    cover reaches beyond the envelope by less than a cell, which is under 3 % of the envelope's width and height together
    or one finest cell. Split where the ids jump most, at the highest bit in which the first and the last column (or row)
    differ, each part lies in a block of ids not much larger than itself. A number's binary digits read in base 4 are
    its bits at every other place, as a cell id has them.
    """
    numbers = lambda group: f"try_cast(regexp_extract_all({geom}, r'{PAIR}', {group}) AS ARRAY<DOUBLE>)"
    low, high = ([f"{f}({numbers(group)})" for group in (1, 2)] for f in ("array_min", "array_max"))
    margin = f"(0.03D * ({high[0]} - {low[0]} + {high[1]} - {low[1]}) + {720.0 / 2**FINEST!r})"
    place = lambda value, limit: f"CAST(floor((least(greatest({value}, -{limit}.0D), {limit}.0D) + {limit}.0D) / 360.0D * {float(2**FINEST)!r}) AS BIGINT)"
    spread = lambda number: f"CAST(conv(bin({number}), 4, 10) AS BIGINT)"
    parts = []
    for axis, limit in ((0, 180), (1, 90)):
        first, last = place(f"{low[axis]} - {margin}", limit), place(f"{high[axis]} + {margin}", limit)
        bit = f"CAST(floor(log2(greatest({first} ^ {last}, 1L))) AS INT)"
        middle = f"shiftleft(shiftright({last}, {bit}), {bit})"
        parts.append([(spread(first), spread(f"greatest({middle} - 1L, 0L)")), (spread(middle), spread(last))])
    code = lambda x, y: f"{1 << 2 * FINEST}L + {x} + 2L * {y}"
    return " OR ".join(f"{cell} BETWEEN {code(x[0], y[0])} AND {code(x[1], y[1])}" for x in parts[0] for y in parts[1])


def geometry_function_sql(level_rows=None) -> list[str]:
    """CREATE statements of the scalar functions, in dependency order."""
    quads = ", ".join(str(q) for q in QUAD_LEVELS)
    return [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION extract_coords(geom STRING)
RETURNS MAP<STRING, ARRAY<DOUBLE>>
COMMENT 'All x and all y coordinates of a WKT text, in text order'
RETURN map('x', try_cast(regexp_extract_all(geom, r'{PAIR}', 1) AS ARRAY<DOUBLE>),
           'y', try_cast(regexp_extract_all(geom, r'{PAIR}', 2) AS ARRAY<DOUBLE>))""",
        """CREATE OR REPLACE TEMPORARY FUNCTION envelope(geom STRING)
RETURNS MAP<STRING, DOUBLE>
COMMENT 'Envelope of a WKT text: keys xmin, ymin, xmax, ymax; NULL without coordinates'
RETURN CASE WHEN size(extract_coords(geom)['x']) > 0 THEN map(
  'xmin', array_min(extract_coords(geom)['x']), 'ymin', array_min(extract_coords(geom)['y']),
  'xmax', array_max(extract_coords(geom)['x']), 'ymax', array_max(extract_coords(geom)['y'])) END""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION great_circle_distance(x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE)
RETURNS DOUBLE
COMMENT 'Great-circle distance in metres on a sphere of radius {EARTH_RADIUS_M}'
RETURN {2 * EARTH_RADIUS_M!r} * asin(sqrt(CASE WHEN {_HAV} > 1.0D THEN 1.0D WHEN {_HAV} < 0.0D THEN 0.0D ELSE {_HAV} END))""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION best_level(geom STRING)
RETURNS BIGINT
COMMENT 'Grid level for a geometry: about a hundred cells along its envelope diagonal'
RETURN {level_sql_case("great_circle_distance(envelope(geom)['xmin'], envelope(geom)['ymin'], envelope(geom)['xmax'], envelope(geom)['ymax'])", level_rows)}""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION grid_quad(level BIGINT)
RETURNS INT
COMMENT 'Quad level of the square grid behind an index level'
RETURN element_at(array({quads}), CAST(level AS INT) + 1)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION grid_cell(gx BIGINT, gy BIGINT, q INT)
RETURNS BIGINT
COMMENT 'Cell id of a grid column and row at a quad level'
RETURN shiftleft(1L, 2 * q) | {_spread_sql("gx")} | shiftleft({_spread_sql("gy")}, 1)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION grid_column(x DOUBLE, q INT)
RETURNS BIGINT
RETURN shiftright(least(CAST(floor((least(greatest(x, -180.0D), 180.0D) + 180.0D) / 360.0D * {float(2**FINEST)!r}) AS BIGINT), {2**FINEST - 1}L), {FINEST} - q)""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION grid_row(y DOUBLE, q INT)
RETURNS BIGINT
RETURN shiftright(least(CAST(floor((least(greatest(y, -90.0D), 90.0D) + 90.0D) / 360.0D * {float(2**FINEST)!r}) AS BIGINT), {2**(FINEST - 1) - 1}L), {FINEST} - q)""",
    ]


def register_geometry_functions(spark: SparkSession, level_rows=None) -> None:
    """Register the scalar geometry functions (no table needed)."""
    for stmt in geometry_function_sql(level_rows):
        spark.sql(stmt)


def filter_function_sql() -> list[str]:
    """CREATE statements of the functions that read the stored tables."""
    cols = ", ".join(f"p.{c}" for c in TRIP_COLUMNS)
    finest = f"cell_{INDEX_LEVELS - 1}"
    return [
        f"""CREATE OR REPLACE TEMPORARY FUNCTION test_geom(location_id BIGINT)
RETURNS STRING
COMMENT 'Rectangle of the zone with this location id (lowest objectid when repeated)'
RETURN SELECT min_by(bbox, objectid) FROM {ZONE_VIEW} z WHERE z.location_id = test_geom.location_id""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION filter_trips(geom STRING)
RETURNS TABLE
COMMENT 'Strategy 1: trips picked up in the envelope of geom'
RETURN SELECT * FROM {POINT_VIEW}
WHERE pickup_longitude BETWEEN envelope(geom)['xmin'] AND envelope(geom)['xmax']
  AND pickup_latitude BETWEEN envelope(geom)['ymin'] AND envelope(geom)['ymax']""",
        f"""CREATE OR REPLACE TEMPORARY FUNCTION filter_trips_grid(geom STRING)
RETURNS TABLE
COMMENT 'Strategy 2: trips in the cells covering the envelope of geom at its best level'
RETURN
WITH b AS (
  SELECT grid_quad(best_level(geom)) AS q, envelope(geom) AS e
), r AS (
  SELECT q, grid_column(e['xmin'], q) AS gx0, grid_column(e['xmax'], q) AS gx1,
         grid_row(e['ymin'], q) AS gy0, grid_row(e['ymax'], q) AS gy1
  FROM b
  WHERE e IS NOT NULL AND e['xmin'] <= 180.0D AND e['xmax'] >= -180.0D
    AND e['ymin'] <= 90.0D AND e['ymax'] >= -90.0D
), cols AS (
  SELECT q, explode(sequence(gx0, gx1)) AS gx, gy0, gy1 FROM r
), cover AS (
  SELECT grid_cell(gx, gy, q) AS cell FROM (SELECT q, gx, explode(sequence(gy0, gy1)) AS gy FROM cols)
)
SELECT {cols}
FROM {INDEX_VIEW} p
JOIN cover c ON shiftright(p.{finest}, 2 * ({FINEST} - grid_quad(best_level(geom)))) = c.cell
WHERE {cell_ranges_sql(f"p.{finest}", "geom")}""",
    ]


def register_filter_functions(spark: SparkSession, project) -> None:
    """Expose the stored tables as views and register the table functions."""
    project.point_table().createOrReplaceTempView(POINT_VIEW)
    project.index_table().createOrReplaceTempView(INDEX_VIEW)
    project.zone_table().createOrReplaceTempView(ZONE_VIEW)
    project.level_table().createOrReplaceTempView(LEVEL_VIEW)
    for stmt in filter_function_sql():
        spark.sql(stmt)


def register_functions(spark: SparkSession, project) -> None:
    """Register every function: scalar helpers first, then the table functions."""
    register_geometry_functions(spark, project.levels())
    register_filter_functions(spark, project)


def run_filter_trips(spark: SparkSession, project, query_geom: str | None, row_limit: int | None) -> DataFrame:
    """``SELECT * FROM filter_trips(:query_geom) LIMIT :row_limit`` with named parameters.

    A NULL or 0 limit returns every row; a negative limit is an error. SQL's LIMIT sends its rows through one task, so
    more than ``MAX_PAGE_ROWS`` are taken from the same statement without it, by the row counts of its partitions.
    """
    register_functions(spark, project)
    if row_limit is not None and row_limit < 0:
        raise ValueError(f"row_limit must not be negative, got {row_limit}")
    if not row_limit or row_limit > MAX_PAGE_ROWS:
        rows = spark.sql("SELECT * FROM filter_trips(:query_geom)", args={"query_geom": query_geom})
        return take_rows(rows, int(row_limit)) if row_limit else rows
    return spark.sql(
        "SELECT * FROM filter_trips(:query_geom) LIMIT :row_limit",
        args={"query_geom": query_geom, "row_limit": int(row_limit)},
    )
