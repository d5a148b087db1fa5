"""A point table fit for filtering: every trip once, with a usable pickup fix, and the rest with a reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.functions.grid import valid_point
from pointgrid.operators.filters import LAT, LON

# Most repeated trip ids sent to all tasks.
MAX_BROADCAST_IDS = 1_000_000


def fix_problem(lon: str = LON, lat: str = LAT) -> Column:
    """Why a fix can't be used; NULL for a usable one. Nothing but the fix is judged."""
    x, y = F.col(lon), F.col(lat)
    return (
        F.when(x.isNull() | y.isNull() | F.isnan(x) | F.isnan(y), "no fix")
        .when(~valid_point(lon, lat), "outside the world")
        .when((x == 0) & (y == 0), "device had no position")
    )


def judged_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id with all columns and ``reason``, NULL for trips that stay.

    Rows with one trip_id are copies. Should they differ, a usable one is taken, and always the same. Only trips that come
    more than once are brought together; the others stay where they are, unless too many ids repeat to be sent to all tasks.
    """
    repeated = trips.groupBy(F.col("trip_id").alias("id")).count().where("count > 1").select("id").checkpoint()
    if repeated.count() > MAX_BROADCAST_IDS:
        return best_copies(trips)
    again = F.col("trip_id").eqNullSafe(F.col("id"))
    once = trips.join(F.broadcast(repeated), again, "left_anti").withColumn("reason", fix_problem())
    return once.unionByName(best_copies(trips.join(F.broadcast(repeated), again, "left_semi")))


def best_copies(trips: DataFrame) -> DataFrame:
    """The best row of every trip_id, with its ``reason``."""
    columns = [F.col(c) for c in trips.columns]
    best = F.min(F.struct(fix_problem().isNotNull().alias("rejected"), *columns, fix_problem().alias("reason"))).alias("trip")
    return trips.groupBy(F.col("trip_id").alias("id")).agg(best).select(*[F.col(f"trip.{c}") for c in trips.columns], "trip.reason")
