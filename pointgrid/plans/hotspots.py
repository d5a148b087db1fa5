"""Hot spots of pickups in space and time: the Getis-Ord score of every place and day."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells for each degree; a power of two, so that cell borders are exact doubles.
CELLS_PER_DEGREE = 128


def pickup_hotspots(trips: DataFrame, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """day, cell_x, cell_y, n_trips, z_score: how far the pickups in and around a cell exceed what the area suggests.

    The area is every cell that a box meets, on every UTC day from the first to the last with a pickup there. A cell is
    compared with its neighbours in all three directions, empty ones included, and gets a row if it has pickups itself.
    Re-sent trips count once. The score is null where all cells are alike or all are neighbours.
    """
    x0, y0, x1, y1 = (math.floor(CELLS_PER_DEGREE * v) for v in (xmin, ymin, xmax, ymax))
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    # Plain bounds on the coordinates reach the scan.
    inside = (lon >= x0 / CELLS_PER_DEGREE) & (lon < (x1 + 1) / CELLS_PER_DEGREE) & (lat >= y0 / CELLS_PER_DEGREE) & (lat < (y1 + 1) / CELLS_PER_DEGREE)
    place = {"day": F.floor(F.unix_seconds("pickup_datetime") / 86400), "x": F.floor(lon * CELLS_PER_DEGREE), "y": F.floor(lat * CELLS_PER_DEGREE)}
    counts = trips.where(inside).groupBy(*[c.alias(n) for n, c in place.items()]).agg(F.count_distinct("trip_id").alias("n")).checkpoint()

    n = F.col("n").cast("decimal(19, 0)")
    total = counts.agg(F.min("day").alias("first"), F.max("day").alias("last"), F.sum(n).alias("sum"), F.sum(n * n).alias("squares")).first()
    first, last = total["first"] or 0, total["last"] or 0
    cells = (x1 - x0 + 1) * (y1 - y0 + 1) * (last - first + 1)
    added = int(total["sum"] or 0)
    # Whole numbers up to here, so that equal counts have no spread at all.
    spread = math.sqrt(cells * int(total["squares"] or 0) - added * added) / cells

    steps = F.array(*[F.lit(s) for s in (-1, 0, 1)])
    near = counts
    for axis in place:
        near = near.withColumn(f"d{axis}", F.explode(steps))
    own = (F.col("dday") == 0) & (F.col("dx") == 0) & (F.col("dy") == 0)
    near = near.groupBy(*[(F.col(a) + F.col(f"d{a}")).alias(a) for a in place]).agg(F.sum("n").alias("around"), F.max(F.when(own, F.col("n"))).alias("n_trips"))

    width = lambda axis, low, high: F.least(F.col(axis) + 1, F.lit(high)) - F.greatest(F.col(axis) - 1, F.lit(low)) + 1
    w = (width("day", first, last) * width("x", x0, x1) * width("y", y0, y1)).cast("double")
    divisor = F.lit(spread) * F.sqrt((F.lit(float(cells)) * w - w * w) / F.lit(float(max(cells - 1, 1))))
    score = F.when(divisor > 0, (F.col("around") - F.lit(added / cells) * w) / divisor)
    return near.where(F.col("n_trips").isNotNull()).select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("x").alias("cell_x"), F.col("y").alias("cell_y"), "n_trips", score.alias("z_score")
    )
