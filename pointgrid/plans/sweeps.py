"""Whole-table sweeps: every zone against every trip, and per-cell counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.functions.grid import FINEST, INDEX_LEVELS, QUAD_LEVELS, cell_column, cell_row, grid_position, quad_level_of, shift_left
from pointgrid.operators.cover import cover_cells, with_cover_bounds
from pointgrid.operators.filters import any_of, resolve_geometry, scan_ranges
from pointgrid.operators.joins import MAX_BROADCAST_TILES, box_join, box_tiles_from_cells, cell_join, explode_tiles
from pointgrid.plans.levels import with_levels
from pointgrid.functions.wkt import with_envelope
from pointgrid.plans.zones import with_bbox_bounds

BOX = ["xmin", "ymin", "xmax", "ymax"]


def zone_boxes(zone_table_df: DataFrame, level_rows=None) -> DataFrame:
    """objectid, location_id, bbox, its corners (as written, 7 decimals), level and cover.

    The level is the zone's level from its outline's envelope (as ``zone_levels``);
    the box and its cover use the rectangle text's corners.

    The outline envelopes are checkpointed (one row per zone, four doubles): the
    later filters on cover and tile bounds would otherwise be pushed below the
    projections and re-run the pattern over every outline text once per reference.
    """
    raw = with_envelope(zone_table_df.select("objectid", "location_id", "bbox", "the_geom"), "the_geom", "raw_")
    raw = raw.drop("the_geom").checkpoint(eager=True)
    leveled = with_levels(raw, level_rows, prefix="raw_").drop("raw_xmin", "raw_ymin", "raw_xmax", "raw_ymax")
    return with_cover_bounds(with_bbox_bounds(leveled, "bbox"))


def zone_sweep(trips: DataFrame, zone_table_df: DataFrame) -> DataFrame:
    """objectid, trip_id, pickup_longitude, pickup_latitude for every zone box and trip in it."""
    boxes = with_bbox_bounds(zone_table_df.select("objectid", "bbox"), "bbox").drop("bbox")
    pts = trips.select("trip_id", "pickup_longitude", "pickup_latitude")
    return box_join(pts, boxes).select("objectid", "trip_id", "pickup_longitude", "pickup_latitude")


def zone_sweep_counts(trips: DataFrame, zone_table_df: DataFrame) -> DataFrame:
    """objectid, location_id, n_trips, n_distinct_trips per zone row (0 without matches).

    The distinct count is planned by Spark as an aggregation on (objectid, trip_id)
    first, which spreads a hot zone's pairs over all tasks by trip id.
    """
    pairs = zone_sweep(trips, zone_table_df)
    counts = pairs.groupBy("objectid").agg(
        F.count(F.lit(1)).alias("n_trips"), F.countDistinct("trip_id").alias("n_distinct_trips")
    )
    return zone_table_df.select("objectid", "location_id").join(counts, "objectid", "left").select(
        "objectid",
        "location_id",
        F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"),
        F.coalesce("n_distinct_trips", F.lit(0)).cast("bigint").alias("n_distinct_trips"),
    )


def zone_cover_cells(zone_table_df: DataFrame, level_rows=None) -> DataFrame:
    """objectid, level, cell: each zone's box covered at the zone's own level."""
    boxes = zone_boxes(zone_table_df, level_rows).drop("quad", "gx0", "gx1", "gy0", "gy1")
    return cover_cells(boxes.where(F.col("xmin").isNotNull()), ["objectid"])


def zone_grid_sweep(indexed: DataFrame, zone_table_df: DataFrame, level_rows=None) -> DataFrame:
    """objectid, trip_id for every zone and trip whose level-k cell is in the zone's cover."""
    boxes = zone_boxes(zone_table_df, level_rows).drop("bbox", "location_id")
    pts = indexed.select("trip_id", "pickup_longitude", "pickup_latitude", "cell_15")
    return cell_join(pts, boxes).select("objectid", "trip_id")


def strategy_comparison(trips: DataFrame, indexed: DataFrame, zone_table_df: DataFrame, level_rows=None) -> DataFrame:
    """objectid, level, box_rows, grid_rows, exact_rows for every zone row."""
    boxes = zone_boxes(zone_table_df, level_rows).drop("bbox", "location_id")
    box_rows = box_join(trips.select("pickup_longitude", "pickup_latitude"), boxes.select("objectid", *BOX)).groupBy(
        "objectid"
    ).agg(F.count(F.lit(1)).alias("box_rows"))
    inside = F.col("pickup_longitude").between(F.col("xmin"), F.col("xmax")) & F.col("pickup_latitude").between(
        F.col("ymin"), F.col("ymax")
    )
    grid = cell_join(indexed.select("pickup_longitude", "pickup_latitude", "cell_15"), boxes).groupBy("objectid").agg(
        F.count(F.lit(1)).alias("grid_rows"), F.count(F.when(inside, F.lit(1))).alias("exact_rows")
    )
    z = boxes.select("objectid", "level")
    return z.join(box_rows, "objectid", "left").join(grid, "objectid", "left").select(
        "objectid",
        "level",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("box_rows", "grid_rows", "exact_rows")],
    )


def cell_counts(indexed: DataFrame, level: int = 12) -> DataFrame:
    """level, cell, n_trips per level-k cell holding a pickup (map-side partial counts)."""
    c = f"cell_{level}"
    return (
        indexed.where(F.col(c).isNotNull())
        .groupBy(F.col(c).alias("cell"))
        .agg(F.count(F.lit(1)).alias("n_trips"))
        .select(F.lit(level).cast("bigint").alias("level"), "cell", "n_trips")
    )


def cell_count_rollup(indexed: DataFrame) -> DataFrame:
    """level, cell, n_trips for all sixteen levels in one aggregation.

    Finest-cell counts are taken first; each is then expanded to its sixteen
    ancestors and summed, one shuffle with map-side combining.
    """
    finest = f"cell_{INDEX_LEVELS - 1}"
    base = indexed.where(F.col(finest).isNotNull()).groupBy(F.col(finest).alias("c")).agg(
        F.count(F.lit(1)).alias("n")
    )
    levels = F.array(
        *[
            F.struct(F.lit(k).cast("bigint").alias("level"), F.shiftright("c", 2 * (FINEST - QUAD_LEVELS[k])).alias("cell"))
            for k in range(INDEX_LEVELS)
        ]
    )
    return (
        base.select(F.explode(levels).alias("lc"), "n")
        .groupBy(F.col("lc.level").alias("level"), F.col("lc.cell").alias("cell"))
        .agg(F.sum("n").cast("bigint").alias("n_trips"))
    )


def box_count_bounds(rollup: DataFrame, geom: str | None, level_rows=None) -> DataFrame:
    """level, lower, upper: trips in the query box bounded from per-cell counts alone.

    upper sums the cells meeting the closed envelope at the geometry's level (the
    grid filter's row count); lower sums the cells lying wholly inside it.
    """
    spark = rollup.sparkSession
    g = resolve_geometry(spark, geom, level_rows)
    if g.empty:
        return spark.range(1).select(
            F.lit(g.level).cast("bigint").alias("level"), F.lit(0).cast("bigint").alias("lower"), F.lit(0).cast("bigint").alias("upper")
        )
    q = g.quad
    c = F.col("cell")
    gx, gy = cell_column(c, q), cell_row(c, q)
    met = gx.between(g.gx0, g.gx1) & gy.between(g.gy0, g.gy1)
    # The counts are stored by level and in order of their cells, so only blocks within these ranges are read.
    near = any_of([c.between(lo >> 2 * (FINEST - q), hi >> 2 * (FINEST - q)) for lo, hi in scan_ranges(g)])
    inside = wholly_inside(gx, gy, F.lit(360.0 / 2**q), *[F.lit(v) for v in (g.xmin, g.ymin, g.xmax, g.ymax)])
    sel = rollup.where((F.col("level") == g.level) & near & met)
    return sel.agg(
        F.coalesce(F.sum(F.when(inside, F.col("n_trips"))), F.lit(0)).cast("bigint").alias("lower"),
        F.coalesce(F.sum("n_trips"), F.lit(0)).cast("bigint").alias("upper"),
    ).select(F.lit(g.level).cast("bigint").alias("level"), "lower", "upper")


def wholly_inside(gx: Column, gy: Column, size: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Whether the cell at a grid position, ``size`` degrees wide, lies inside a box, clear of its border."""
    eps = 1e-9
    x, y = gx * size - 180.0, gy * size - 90.0
    return (x >= xmin + eps) & (x + size <= xmax - eps) & (y >= ymin + eps) & (y + size <= ymax - eps)


def stored_count_bounds(rollup: DataFrame, boxes: DataFrame, keys: list[str], max_broadcast_tiles: int = MAX_BROADCAST_TILES) -> DataFrame:
    """keys, lower, upper for many boxes at once, each from the stored counts of its own level.

    ``boxes`` has the keys, level, xmin..ymax and the cover as quad and gx0..gy1. upper counts the trips in all cells that
    meet the box, lower those in cells wholly inside it. Boxes without trips in their cells give no row. Each box is cut into
    a few tiles of about its size, however many cells it covers, and every stored count is looked up once per tile size.
    """
    tiles = explode_tiles(box_tiles_from_cells(boxes.where("gx0 is not null"))).checkpoint()
    sizes = tiles.groupBy("level", "t").count().collect()  # at most one row per grid level and tile level
    tiles = F.broadcast(tiles) if sum(r["count"] for r in sizes) <= max_broadcast_tiles else tiles
    levels, ladder = sorted({int(r["level"]) for r in sizes}), sorted({int(r["t"]) for r in sizes})
    counts = rollup.where(F.col("level").isin(levels)).select(F.col("level").cast("bigint").alias("level"), "cell", "n_trips", quad_level_of(F.col("level")).alias("q"))
    x, y = grid_position(F.col("cell"), F.col("q"))
    first = shift_left(F.col("cell"), (F.lit(FINEST) - F.col("q")) * 2)
    places = F.array(*[F.struct(F.lit(t).alias("t"), F.shiftright(first, 2 * (FINEST - t)).alias("tile")) for t in ladder]).cast("array<struct<t: int, tile: bigint>>")
    counts = counts.select("level", "n_trips", x.alias("x"), y.alias("y"), F.inline(places))
    met = F.col("x").between(F.col("gx0"), F.col("gx1")) & F.col("y").between(F.col("gy0"), F.col("gy1"))
    inside = wholly_inside(F.col("x"), F.col("y"), F.lit(360.0) / F.pow(F.lit(2.0), "quad"), *[F.col(c) for c in BOX])
    return counts.join(tiles, ["level", "t", "tile"]).where(met).groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(inside, F.col("n_trips"))), F.lit(0)).cast("bigint").alias("lower"), F.sum("n_trips").cast("bigint").alias("upper")
    )


def zone_count_bounds(rollup: DataFrame, zone_table_df: DataFrame, level_rows=None) -> DataFrame:
    """objectid, level, lower, upper: the trips in every zone's rectangle bounded from stored counts; 0 and 0 without a rectangle."""
    boxes = zone_boxes(zone_table_df, level_rows).drop("bbox", "location_id")
    found = stored_count_bounds(rollup, boxes, ["objectid"])
    return boxes.select("objectid", "level").join(found, "objectid", "left").select(
        "objectid", "level", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lower", "upper")]
    )
