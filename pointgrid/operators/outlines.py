"""Points in polygons: which of many outlines hold a point, decided by its grid tile and a few edges.

A ray from a point crosses the edges of a ring that holds it an odd number of times. To test every point against
thousands of edges would be slow, so each outline is first cut into grid tiles, some ten to sixty along its longer side:

* a tile that no edge touches lies wholly inside or outside; points in it need no test, and outside tiles aren't kept;
* a tile on the border carries the edges that a ray can meet from there: those in its row of tiles, on the side with
  fewer of them. That is mostly the tile's own piece of the border.

All outlines of a tile stand in one row, so a point looks up one row for each tile size in use. The table of tiles
depends only on the outlines. It is broadcast behind a check of its size, and the points are never shuffled or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.functions.grid import FINEST, cell_from_grid, cell_from_grid_dynamic, clamp_lat, clamp_lon, column_at_finest, row_at_finest, shift_right
from pointgrid.functions.wkt import coord_xs, coord_ys, polygon_rings
from pointgrid.operators.joins import tile_level

# Least number of tiles along the longer side of an outline.
TILES_ALONG_OUTLINE = 8
# Most tiles and edges together that are sent to every task (about 40 bytes each).
MAX_BROADCAST_EDGES = 5_000_000
# An edge counts as touching tiles this near (degrees), so rounding can't hide it from one.
TOUCH = 1e-9


def outline_edges(outlines: DataFrame, key: str, geom: str) -> DataFrame:
    """(id, polygon, ring, x1, y1, x2, y2): every edge of every ring; open rings are closed, unusable texts give no rows."""
    polygons = outlines.select(F.col(key).alias("id"), F.posexplode(polygon_rings(geom)).alias("polygon", "rings"))
    rings = polygons.select("id", "polygon", F.posexplode("rings").alias("ring", "text"))
    rings = rings.select("id", "polygon", "ring", coord_xs("text").alias("xs"), coord_ys("text").alias("ys")).where(F.size("xs") > 0)
    at = lambda values, i: F.get(values, i)
    following = lambda values, i: F.coalesce(F.get(values, i + 1), F.get(values, F.lit(0)))
    places = F.sequence(F.lit(0), F.size("xs") - 1)
    edges = F.transform(places, lambda i: F.struct(
        at(F.col("xs"), i).alias("x1"), at(F.col("ys"), i).alias("y1"), following(F.col("xs"), i).alias("x2"), following(F.col("ys"), i).alias("y2")))
    return rings.select("id", "polygon", "ring", F.inline(edges))


def crosses(edge: Column, y: Column) -> Column:
    """Whether a level line at height y crosses an edge; a shared end point counts for one of two edges."""
    return (edge["y1"] > y) != (edge["y2"] > y)


def crossing_x(edge: Column, y: Column) -> Column:
    """Where the line at height y meets an edge that isn't level."""
    return edge["x1"] + F.try_divide(y - edge["y1"], edge["y2"] - edge["y1"]) * (edge["x2"] - edge["x1"])


def outline_tiles(outlines: DataFrame, key: str = "objectid", geom: str = "the_geom") -> DataFrame:
    """(t, tile, outlines): for every tile size t and tile the outlines that reach into it, with the edges needed there.

    The result is checkpointed, so the texts are read once.
    """
    edges = outline_edges(outlines, key, geom).checkpoint()
    spans = edges.groupBy("id").agg(*[(F.max(F.greatest(f"{c}1", f"{c}2")) - F.min(F.least(f"{c}1", f"{c}2"))).alias(c) for c in "xy"])
    levels = spans.select("id", tile_level(F.col("x") / TILES_ALONG_OUTLINE, F.col("y") / TILES_ALONG_OUTLINE).alias("t"))
    shift = F.lit(FINEST) - F.col("t")
    row = lambda y: shift_right(row_at_finest(clamp_lat(y)), shift)
    column = lambda x: shift_right(column_at_finest(clamp_lon(x)), shift)
    low, high = F.least("y1", "y2"), F.greatest("y1", "y2")
    rows = edges.join(levels, "id").withColumn("row", F.explode(F.sequence(row(low), row(high))))
    # The part of the edge within its row of tiles, and the columns of tiles that it touches there.
    size = F.lit(360.0) / F.pow(F.lit(2.0), "t")
    edge = {c: F.col(c) for c in ("x1", "y1", "x2", "y2")}
    ends = [F.coalesce(crossing_x(edge, F.least(F.greatest(F.col("row") * size + d - 90, low), high)), F.col(x)) for x, d in (("x1", F.lit(0.0)), ("x2", size))]
    left, right = F.least("x1", "x2"), F.greatest("x1", "x2")
    rows = rows.withColumns({"first": column(F.greatest(F.least(*ends), left) - TOUCH), "last": column(F.least(F.greatest(*ends), right) + TOUCH)})
    piece = F.struct("x1", "y1", "x2", "y2", "first", "last")
    rings = rows.groupBy("id", "polygon", "ring", "t", "row").agg(F.collect_list(piece).alias("edges"), F.min("first").alias("first"), F.max("last").alias("last"))
    tiles = rings.select("id", "polygon", "ring", "t", "row", "edges", F.explode(F.sequence("first", "last")).alias("column"))
    here = F.col("column")
    middle = (F.col("row") + 0.5) * size - 90
    eastward, westward = F.filter("edges", lambda e: e["last"] >= here), F.filter("edges", lambda e: e["first"] <= here)
    tiles = tiles.withColumns({
        "border": F.exists("edges", lambda e: (e["first"] <= here) & (e["last"] >= here)),
        "inside": F.size(F.filter("edges", lambda e: (e["first"] > here) & crosses(e, middle))) % 2 == 1,
        "east": F.size(eastward) <= F.size(westward),
    }).where("border or inside")
    near = F.when(F.col("border"), F.when(F.col("east"), eastward).otherwise(westward)).otherwise(F.array())
    near = F.transform(near, lambda e: F.struct(*[e[c].alias(c) for c in ("x1", "y1", "x2", "y2")]))
    ring = F.struct("ring", "border", "east", near.alias("edges"))
    tile = cell_from_grid_dynamic(here, F.col("row"), F.col("t")).alias("tile")
    polygons = tiles.select("id", "polygon", "t", tile, ring.alias("part")).groupBy("t", "tile", "id", "polygon").agg(F.collect_list("part").alias("rings"))
    return polygons.groupBy("t", "tile").agg(F.collect_list(F.struct("id", "rings")).alias("outlines")).checkpoint()


def holds(rings: Column, x: Column, y: Column) -> Column:
    """Whether a polygon, as its rings near the point, holds the point: in the first ring and no other, or on any edge."""

    def on(e: Column) -> Column:
        aside = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
        return (aside == 0) & x.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])) & y.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"]))

    def met(ring: Column, e: Column) -> Column:
        at = crossing_x(e, y)
        return crosses(e, y) & F.when(ring["east"], at > x).otherwise(at < x)

    within = lambda ring: ~ring["border"] | (F.size(F.filter(ring["edges"], lambda e: met(ring, e))) % 2 == 1)
    on_edge = F.exists(rings, lambda ring: F.exists(ring["edges"], on))
    return on_edge | (F.exists(rings, lambda r: (r["ring"] == 0) & within(r)) & ~F.exists(rings, lambda r: (r["ring"] > 0) & within(r)))


def with_outline(points: DataFrame, tiles: DataFrame, lon: str, lat: str, name: str) -> DataFrame:
    """Adds `name`: the least id of the outlines that hold the point (lon, lat), or null.

    `tiles` comes from `outline_tiles`. Every point row stays, once. Null or NaN coordinates lie in no outline.
    """
    sizes = tiles.groupBy("t").agg(F.sum(1 + F.aggregate("outlines", F.lit(0), lambda n, o: n + F.aggregate(o["rings"], F.lit(1), lambda m, r: m + F.size(r["edges"])))).alias("n")).collect()
    if not sizes:
        return points.withColumn(name, F.lit(None).cast(tiles.schema["outlines"].dataType.elementType["id"].dataType))
    x, y, finest = F.col(f"`{lon}`"), F.col(f"`{lat}`"), "__finest"
    usable = ~F.isnan(x) & ~F.isnan(y)
    out = points.withColumn(finest, F.when(usable, cell_from_grid(column_at_finest(clamp_lon(x)), row_at_finest(clamp_lat(y)), FINEST)))
    found = []
    for t, n in sorted((int(r["t"]), r["n"]) for r in sizes):
        there = tiles.where(F.col("t") == t).select(F.col("tile").alias("__tile"), F.col("outlines").alias("__outlines"))
        there = F.broadcast(there) if n <= MAX_BROADCAST_EDGES else there
        held = F.array_min(F.transform(F.filter("__outlines", lambda o: holds(o["rings"], x, y)), lambda o: o["id"]))
        out = out.join(there, F.shiftright(finest, 2 * (FINEST - t)) == F.col("__tile"), "left").withColumn(f"__in_{t}", held).drop("__tile", "__outlines")
        found.append(f"__in_{t}")
    lowest = F.col(found[0]) if len(found) == 1 else F.least(*found)
    return out.withColumn(name, lowest).drop(finest, *found)
