"""Zone table jobs: envelopes, vertices, rectangles, diagonals, levels, picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.operators.limits import number_rows
from pointgrid.operators.outlines import outline_tiles, with_outline
from pointgrid.functions.wkt import coord_xs, coord_ys, rectangle_wkt, with_envelope
from pointgrid.plans.levels import envelope_diagonal, with_levels
from pointgrid.sources.schemas import ZONE_TABLE_COLUMNS

# The pickup and drop-off coordinates of a trip.
FIXES = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")


def zone_envelopes(zones: DataFrame) -> DataFrame:
    """objectid, xmin, ymin, xmax, ymax of every zone outline (NULLs without pairs)."""
    return with_envelope(zones.select("objectid", "the_geom"), "the_geom").select(
        "objectid", "xmin", "ymin", "xmax", "ymax"
    )


def zone_vertices(zones: DataFrame) -> DataFrame:
    """One row per coordinate pair of every outline: objectid, vertex_no (from 1), x, y.

    The x and y arrays come from one pattern, so they are aligned; ``posexplode``
    keeps text order across parts and rings (closing vertices repeat).
    """
    pairs = zones.select(
        "objectid", F.arrays_zip(coord_xs("the_geom").alias("x"), coord_ys("the_geom").alias("y")).alias("p")
    )
    return pairs.select("objectid", F.posexplode("p").alias("pos", "v")).select(
        "objectid",
        (F.col("pos") + 1).cast("int").alias("vertex_no"),
        F.col("v.x").alias("x"),
        F.col("v.y").alias("y"),
    )


def zone_table(zones: DataFrame) -> DataFrame:
    """The stored zone table: objectid, zone, location_id, borough, the_geom, bbox.

    ``bbox`` is the envelope as a closed rectangle in WKT with 7-decimal corners;
    NULL when the outline holds no coordinate pair. Text columns are unchanged.
    """
    e = with_envelope(zones, "the_geom")
    return e.withColumn(
        "bbox", rectangle_wkt(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    ).select(*ZONE_TABLE_COLUMNS)


def with_bbox_bounds(df: DataFrame, bbox_col: str = "bbox", prefix: str = "") -> DataFrame:
    """Add xmin..ymax read back from rectangle text (its 7-decimal corners)."""
    return with_envelope(df, bbox_col, prefix)


def zone_diagonals(zones: DataFrame) -> DataFrame:
    """objectid, zone, location_id, borough and the great-circle length (m) of the
    envelope's diagonal, computed per zone and joined back to the attributes."""
    e = zone_envelopes(zones).select(
        "objectid",
        envelope_diagonal(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax")).alias("diagonal_distance"),
    )
    attrs = zones.select("objectid", "zone", "location_id", "borough")
    return attrs.join(e, "objectid", "inner").select(
        "objectid", "zone", "location_id", "borough", "diagonal_distance"
    )


def widest_zones(zones: DataFrame, k: int = 1) -> DataFrame:
    """The k zones with the longest envelope diagonal, largest first, ties to the lower
    objectid: rank, objectid, zone, diagonal_distance. A top-k, planned as
    TakeOrderedAndProject (each task keeps its best k)."""
    top = (
        zone_diagonals(zones)
        .where(F.col("diagonal_distance").isNotNull())
        .orderBy(F.col("diagonal_distance").desc(), F.col("objectid").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("diagonal_distance").desc(), F.col("objectid").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "objectid", "zone", "diagonal_distance"
    )


def zone_levels(zones: DataFrame, level_rows=None, cells_along_diagonal: float = 100) -> DataFrame:
    """objectid, diagonal_m, level of every zone, all zones in one projection."""
    return with_levels(zone_envelopes(zones), level_rows, cells_along_diagonal).select(
        "objectid", "diagonal_m", "level"
    )


def trip_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """trip_id, the feed's zone ids, and the zone rows whose outlines hold the pickup and the drop-off.

    Of several zones that hold a fix the one with the lowest objectid counts; without any, or without a fix, it is NULL.
    Every trip row stays. The zones' tiles are made once and serve both fixes.
    """
    zoned = with_trip_zones(trips.select("trip_id", "pu_location_id", "do_location_id", *FIXES), outline_tiles(zones))
    return zoned.drop(*FIXES)


def with_trip_zones(trips: DataFrame, tiles: DataFrame) -> DataFrame:
    """Adds pickup_objectid and dropoff_objectid, looked up in the zones' outline tiles."""
    return with_outline(with_outline(trips, tiles, *FIXES[:2], "pickup_objectid"), tiles, *FIXES[2:], "dropoff_objectid")


def zone_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """from_objectid, to_objectid, n_trips, median_seconds for every pair of zones with trips from the first to the second.

    A trip sent repeatedly counts once. The median is exact, over trips that end no earlier than they begin, and NULL
    without any. It is found in two steps, as one pair may hold much of the table: counts per whole second tell in which
    second the middle trips lie, and only the durations within it are put in order.
    """
    once = trips.select("trip_id", "pickup_datetime", "dropoff_datetime", *FIXES).dropDuplicates(["trip_id"])
    pair = ["from_objectid", "to_objectid"]
    zoned = with_trip_zones(once, outline_tiles(zones)).select(
        F.col("pickup_objectid").alias(pair[0]), F.col("dropoff_objectid").alias(pair[1]),
        (F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")).alias("micros"),
    )
    timed = F.when(F.col("micros") >= 0, F.col("micros"))
    counts = zoned.where("from_objectid is not null and to_objectid is not null").groupBy(*pair, timed.alias("micros")).agg(F.count("*").alias("n")).checkpoint()
    flows = counts.groupBy(*pair).agg(F.sum("n").alias("n_trips"), F.coalesce(F.sum(F.when(F.col("micros").isNotNull(), F.col("n"))), F.lit(0)).alias("timed"))
    durations = counts.where("micros is not null").withColumn("second", F.floor(F.col("micros") / 1_000_000))
    seconds = durations.groupBy(*pair, "second").agg(F.sum("n").alias("held")).withColumn("upto", F.sum("held").over(Window.partitionBy(*pair).orderBy("second")))
    # The places of the middle one or two trips, from 1.
    middle = (F.floor((F.col("timed") + 1) / 2), F.floor(F.col("timed") / 2) + 1)
    before = F.col("upto") - F.col("held")
    near = seconds.join(flows, pair).where((before < middle[1]) & (F.col("upto") >= middle[0])).select(*pair, "second", "timed", before.alias("before"))
    placed = durations.join(near, [*pair, "second"]).withColumn("place", F.col("before") + F.sum("n").over(Window.partitionBy(*pair, "second").orderBy("micros")))
    median = sum(F.min(F.when(F.col("place") >= m, F.col("micros"))) for m in middle) / 2_000_000
    medians = placed.groupBy(*pair).agg(median.alias("median_seconds"))
    return flows.join(medians, pair, "left").select(*pair, "n_trips", "median_seconds")


def zones_by_location(zone_table_df: DataFrame) -> DataFrame:
    """One row per location_id: the zone row with the lowest objectid (objectid, bbox)."""
    return zone_table_df.groupBy("location_id").agg(
        F.min_by(F.struct("objectid", "bbox"), F.col("objectid")).alias("z")
    ).select("location_id", F.col("z.objectid").alias("objectid"), F.col("z.bbox").alias("bbox"))


def eligible_random_zones(zone_table_df: DataFrame) -> DataFrame:
    """Zones a random pick may return, numbered 1..m: location ids 1..(zone rows),
    lowest objectid per id. Columns: pick_no, objectid, bbox."""
    n_rows = zone_table_df.count()
    by_loc = zones_by_location(zone_table_df).where(F.col("location_id").between(1, n_rows))
    return number_rows(by_loc, ["location_id"], "pick_no").select("pick_no", "objectid", "bbox")
