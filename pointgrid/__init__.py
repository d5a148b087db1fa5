"""pointgrid: which points of a very large table fall inside a query geometry.

Spark-native building blocks for point-in-area queries:

* ``functions``: WKT coordinates, envelopes, great-circle distance and a
  hierarchical square grid, all as Column expressions;
* ``operators``: box filter (Strategy 1), grid-cell filter (Strategy 2),
  covers, the many-box tile join, z-order layout, exact per-group limits;
* ``plans``: level table and level rule, zone and request jobs, sweeps;
* ``sources``: declared schemas, readers and versioned table storage;
* ``sql``: the same operations as SQL functions;
* ``streaming``: the indexing, filtering and counting jobs on a trip stream;
* ``jobs``: runnable jobs over a folder of source tables.
"""

from pointgrid.operators.filters import box_filter, grid_filter
from pointgrid.operators.layout import index_points, zorder_points

__all__ = ["box_filter", "grid_filter", "index_points", "zorder_points"]
