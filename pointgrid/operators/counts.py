"""How many points lie in each of many boxes, without pairing boxes with points.

Points and boxes are dealt into blocks, and every block of points meets every block of boxes once. Within such a pair the
points are sorted by x and their y ranks are split bit by bit, so a box is counted in as many steps as a rank has bits,
however many points it holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most points (or boxes) of one block on average: some 100 MB of a task's memory.
BLOCK_ROWS = 500_000

BOUNDS = ["xmin", "ymin", "xmax", "ymax"]


def sums_in_boxes(x, y, n, xmin, ymin, xmax, ymax) -> np.ndarray:
    """The sum of ``n`` over the points (x, y) in each closed box."""
    order = np.argsort(x, kind="stable")
    x, n, heights = x[order], n[order], np.sort(y)
    rank = np.searchsorted(heights, y[order])
    first, end = np.searchsorted(x, xmin), np.searchsorted(x, xmax, side="right")
    # Once for the points below the box's upper side, once for those below its lower side.
    below = np.concatenate([np.searchsorted(heights, ymax, side="right"), np.searchsorted(heights, ymin)])
    end = np.tile(np.maximum(first, end), 2)
    first, total = np.tile(first, 2), np.zeros(len(below), dtype="int64")
    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    for bit in reversed(range(len(x).bit_length())):
        low = (rank >> bit) & 1 == 0
        lows, summed, upper = running(low), running(np.where(low, n, 0)), (below >> bit) & 1 == 1
        total += np.where(upper, summed[end] - summed[first], 0)
        first, end = (np.where(upper, lows[-1] + at - lows[at], lows[at]) for at in (first, end))
        rank, n = (np.concatenate([values[low], values[~low]]) for values in (rank, n))
    return total[: len(xmin)] - total[len(xmin) :]


def count_in_boxes(points: DataFrame, boxes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """xmin, ymin, xmax, ymax, n for each distinct closed box: the sum of ``n`` over the points (x, y) in it.

    Points without a number for x or y are in no box. Boxes without points may be missing.
    """
    # One row per place, however many points share it, so that equal points can't fill a block.
    places = points.where("x is not null and y is not null and not isnan(x) and not isnan(y)")
    places = places.groupBy(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y")).agg(F.sum("n").alias("n")).checkpoint()
    boxes = boxes.select(*BOUNDS).where("xmin is not null").distinct().checkpoint()
    blocks, turns = (max(1, math.ceil(rows.count() / block_rows)) for rows in (places, boxes))
    block = lambda columns, count: F.pmod(F.xxhash64(*columns), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    places = places.withColumn("block", block(["x", "y"], blocks)).withColumn("turn", every(turns))
    boxes = boxes.withColumn("turn", block(BOUNDS, turns)).withColumn("block", every(blocks))

    def count(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = sums_in_boxes(*(held[c].to_numpy() for c in ("x", "y", "n")), *(asked[c].to_numpy() for c in BOUNDS))
        return asked[BOUNDS].assign(n=found)[found > 0]

    met = places.groupBy("block", "turn").cogroup(boxes.groupBy("block", "turn"))
    parts = met.applyInPandas(count, ", ".join(f"{c} double" for c in BOUNDS) + ", n long")
    return parts.groupBy(*BOUNDS).agg(F.sum("n").alias("n"))
