"""The trips nearest to many centres, found through counts of trips per grid cell.

A centre's search area is narrowed level by level. At each level the cells that are still possible are ordered by the
farthest that a trip in them can be; once the first ones hold k trips, no cell that begins farther away matters. Only
the trips in the last, small cells are measured. So a centre in the middle of an ocean costs no more than one in a city,
and nothing depends on the size of the query box.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.functions.distance import EARTH_RADIUS_M, great_circle_m
from pointgrid.functions.grid import FINEST, finest_cell, grid_position, valid_point
from pointgrid.operators.filters import LAT, LON

# Quad levels at which the search area is narrowed; the first has at most 128 cells.
SEARCH_LEVELS = (4, 7, 10, 13, 16, 19)
# Added to every bound (metres), so rounding can't exclude a cell.
SLACK_M = 0.01
# Centres whose cells one task narrows down; each has some hundred possible cells at a level.
CENTRES_PER_TASK = 500


def trip_fixes(trips: DataFrame, k: int) -> DataFrame:
    """trip_id, x, y and the finest cell of every trip with a valid pickup, each trip once.

    Of trips at exactly the same place only the k with the lowest ids can be needed, so a taxi stand with a tenth of all
    trips adds k rows.
    """
    once = trips.where(valid_point(LON, LAT)).select("trip_id", F.col(LON).alias("x"), F.col(LAT).alias("y")).dropDuplicates(["trip_id"])
    place = F.row_number().over(Window.partitionBy("x", "y").orderBy("trip_id"))
    return once.withColumn("place", place).where(F.col("place") <= k).select("trip_id", "x", "y", finest_cell("x", "y").alias("cell"))


def nearest_trips(centres: DataFrame, trips: DataFrame, k: int = 10) -> DataFrame:
    """x, y, rank, trip_id, distance_m: the k trips picked up nearest to each centre (x, y), nearest first.

    Equally near trips are ranked by id. Fewer than k rows come only if there are fewer trips. The centres must be
    distinct and valid coordinates.
    """
    fixes = trip_fixes(trips, k).checkpoint()
    at = lambda level: F.shiftright("cell", 2 * (FINEST - level))
    counts = fixes.groupBy(at(SEARCH_LEVELS[-1]).alias("cell")).agg(F.count("*").alias("n")).checkpoint()
    by_level = {level: counts.groupBy(F.shiftright("cell", 2 * (SEARCH_LEVELS[-1] - level)).alias("cell")).agg(F.sum("n").alias("n")) for level in SEARCH_LEVELS}
    top = by_level[SEARCH_LEVELS[0]].collect()  # one row per cell of the coarsest level
    if not top:
        return centres.select("x", "y", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("trip_id"), F.lit(0.0).alias("distance_m")).where(F.lit(False))
    start = F.array(*[F.struct(F.lit(r["cell"]).alias("cell"), F.lit(r["n"]).alias("n")) for r in top])
    # A centre's cells take little room in a shuffle but much in a sort, so the number of tasks follows the centres, not the bytes.
    tasks = max(centres.sparkSession.sparkContext.defaultParallelism, math.ceil(centres.count() / CENTRES_PER_TASK))
    near = within_reach(centres.select("x", "y", F.inline(start)).repartition(tasks, "x", "y"), SEARCH_LEVELS[0], k)
    for before, level in zip(SEARCH_LEVELS, SEARCH_LEVELS[1:]):
        finer = by_level[level].select(F.shiftright("cell", 2 * (level - before)).alias("parent"), "cell", "n")
        inner = near.select("x", "y", F.col("cell").alias("parent")).join(finer, "parent")
        near = within_reach(inner.repartition(tasks, "x", "y"), level, k)
    found = fixes.select(F.col("x").alias("tx"), F.col("y").alias("ty"), "trip_id", at(SEARCH_LEVELS[-1]).alias("cell")).join(near, "cell")
    found = found.select("x", "y", "trip_id", great_circle_m(F.col("x"), F.col("y"), F.col("tx"), F.col("ty")).alias("distance_m"))
    rank = F.row_number().over(Window.partitionBy("x", "y").orderBy("distance_m", "trip_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("x", "y", "rank", "trip_id", "distance_m")


def within_reach(cells: DataFrame, level: int, k: int) -> DataFrame:
    """The (x, y, cell) rows that can hold one of the k trips nearest to (x, y), from all possible cells with their counts."""
    size = 360.0 / 2**level
    column, row = grid_position(F.col("cell"), F.lit(level))
    middle = great_circle_m(F.col("x"), F.col("y"), (column + 0.5) * size - 180, (row + 0.5) * size - 90)
    # From the middle of a cell to any point in it: half its width and half its height at most.
    reach = math.radians(size) * EARTH_RADIUS_M + SLACK_M
    centre = Window.partitionBy("x", "y")
    ordered = cells.withColumn("middle", middle).withColumn("held", F.sum("n").over(centre.orderBy("middle", "cell")))
    enough = F.min(F.when(F.col("held") >= k, F.col("middle"))).over(centre)
    return ordered.withColumn("enough", enough).where(F.col("enough").isNull() | (F.col("middle") - reach <= F.col("enough") + reach)).select("x", "y", "cell")


def nearest_to_requests(boxes: DataFrame, trips: DataFrame, k: int = 10) -> DataFrame:
    """request_id, rank, trip_id, distance_m for the centre of every request's box (request_id, xmin..ymax).

    Each distinct centre is searched once. Requests without a box or with a centre outside the world give no rows.
    """
    centred = boxes.select("request_id", ((F.col("xmin") + F.col("xmax")) / 2).alias("x"), ((F.col("ymin") + F.col("ymax")) / 2).alias("y"))
    centred = centred.where(valid_point("x", "y")).checkpoint()
    return centred.join(nearest_trips(centred.select("x", "y").distinct(), trips, k), ["x", "y"]).select("request_id", "rank", "trip_id", "distance_m")
