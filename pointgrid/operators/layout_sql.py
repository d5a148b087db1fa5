"""Reference SQL (DuckDB, over the source tables as views) for the layout jobs."""

from pointgrid.functions import duck_sql as d
from pointgrid.functions.grid import INDEX_LEVELS
from pointgrid.sources.schemas import TRIP_COLUMNS

# The point table, its clustered rewrite and the full-size sample hold the feed's rows.
POINT_TABLE_SQL = "SELECT * FROM yellow_trips"

# Every trip with its pickup cell at all sixteen levels.
INDEXED_TRIPS_SQL = (
    "SELECT " + ", ".join(TRIP_COLUMNS) + ", "
    + ", ".join(f"{d.cell_at('f', k)} AS cell_{k}" for k in range(INDEX_LEVELS))
    + f" FROM (SELECT *, {d.finest_cell('pickup_longitude', 'pickup_latitude')} AS f FROM yellow_trips)"
)
