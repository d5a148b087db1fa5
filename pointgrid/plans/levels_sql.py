"""Reference SQL (DuckDB) for the level table."""


from pointgrid.functions.grid import AUTHALIC_RADIUS_M

_SURFACE = 4.0 * 3.141592653589793 * AUTHALIC_RADIUS_M**2
_HEX = 3.0 * 3.0**0.5

# The 16-row level table: cell count, mean area and edge per level, next edge.
GRID_LEVELS_SQL = f"""
SELECT res, num_cells, cell_area, edge_length,
       coalesce(lead(edge_length) OVER (ORDER BY res), 0.0) AS edge_length_next
FROM (SELECT res, num_cells, {_SURFACE!r} / num_cells AS cell_area,
             sqrt(2.0 * ({_SURFACE!r} / num_cells) / {_HEX!r}) AS edge_length
      FROM (SELECT range AS res, CAST(2 + 120 * pow(7.0, range) AS BIGINT) AS num_cells FROM range(16)))
"""
