"""Single-geometry point filters: Strategy 1 (box), Strategy 2 (grid cells) and the geometry's own shape.

The first two resolve the query geometry before the point scan is planned, so the
scan sees literal bounds: Parquet statistics skip the blocks that cannot hold
a match, and no per-row work touches the geometry text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointgrid.functions.grid import (
    FINEST,
    INDEX_LEVELS,
    QUAD_LEVELS,
    cell_column,
    cell_from_grid,
    cell_row,
    cover_bounds,
)
from pointgrid.functions.wkt import envelope
from pointgrid.operators.outlines import outline_tiles, with_outline
from pointgrid.plans.levels import DEFAULT_CELLS_ALONG_DIAGONAL, with_levels

LON, LAT = "pickup_longitude", "pickup_latitude"
# Largest cover joined as a broadcast side (cells; 8 bytes each).
MAX_BROADCAST_CELLS = 2_000_000
# Most cell-id ranges handed to the Parquet scan as a pushed filter.
MAX_SCAN_RANGES = 16


def in_box(lon: Column, lat: Column, xmin, ymin, xmax, ymax) -> Column:
    """Closed box test; NULL or NaN coordinates never pass."""
    return lon.between(xmin, xmax) & lat.between(ymin, ymax)


def box_filter(points: DataFrame, geom: str | None, lon: str = LON, lat: str = LAT) -> DataFrame:
    """Strategy 1: the rows whose (lon, lat) lies in the closed envelope of ``geom``.

    The envelope is an expression over the literal text; Catalyst folds it to
    four constants and pushes the range predicate into the Parquet scan. A text
    without coordinates gives NULL bounds and so no rows.
    """
    e = envelope(F.lit(geom).cast("string"))
    return points.where(in_box(F.col(lon), F.col(lat), e["xmin"], e["ymin"], e["xmax"], e["ymax"]))


def polygon_filter(points: DataFrame, geom: str | None, lon: str = LON, lat: str = LAT) -> DataFrame:
    """The rows whose (lon, lat) lies inside the POLYGON or MULTIPOLYGON ``geom`` itself, its edges included.

    The envelope's range predicate reaches the scan first, as in ``box_filter``; the points in it are then tested
    against the few edges near them. A text that isn't such a geometry gives no rows.
    """
    one = points.sparkSession.range(1).select("id", F.lit(geom).cast("string").alias("geom"))
    found = with_outline(box_filter(points, geom, lon, lat), outline_tiles(one, "id", "geom"), lon, lat, "__outline")
    return found.where(F.col("__outline").isNotNull()).select(*[F.col(f"`{c}`") for c in points.columns])


@dataclass(frozen=True)
class GridQuery:
    """A query geometry resolved for the grid filter."""

    xmin: float | None
    ymin: float | None
    xmax: float | None
    ymax: float | None
    diagonal_m: float | None
    level: int | None
    gx0: int | None
    gx1: int | None
    gy0: int | None
    gy1: int | None

    @property
    def empty(self) -> bool:
        return self.level is None or self.gx0 is None

    @property
    def quad(self) -> int:
        return QUAD_LEVELS[self.level]

    @property
    def cell_count(self) -> int:
        return 0 if self.empty else (self.gx1 - self.gx0 + 1) * (self.gy1 - self.gy0 + 1)


def resolve_geometry(
    spark: SparkSession,
    geom: str | None,
    level_rows=None,
    cells_along_diagonal: float = DEFAULT_CELLS_ALONG_DIAGONAL,
    level: int | None = None,
) -> GridQuery:
    """Envelope, level and cover bounds of one geometry: a one-row Spark job."""
    one = spark.range(1).select(envelope(F.lit(geom).cast("string")).alias("e")).select("e.*")
    one = with_levels(one, level_rows, cells_along_diagonal)
    if level is not None:
        one = one.withColumn("level", F.when(F.col("xmin").isNotNull(), F.lit(level).cast("bigint")))
    q = F.element_at(F.array(*[F.lit(v) for v in QUAD_LEVELS]), F.col("level").cast("int") + 1)
    b = cover_bounds(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), q)
    r = one.select("*", *[c.alias(n) for n, c in b.items()]).first()
    lvl = None if r["level"] is None else int(r["level"])
    return GridQuery(
        r["xmin"], r["ymin"], r["xmax"], r["ymax"], r["diagonal_m"], lvl,
        *(None if r[n] is None else int(r[n]) for n in ("gx0", "gx1", "gy0", "gy1")),
    )


def _interleave(gx: int, gy: int, q: int) -> int:
    v = 1 << (2 * q)
    for i in range(q):
        v |= ((gx >> i) & 1) << (2 * i)
        v |= ((gy >> i) & 1) << (2 * i + 1)
    return v


def scan_ranges(g: GridQuery, max_ranges: int = MAX_SCAN_RANGES) -> list[tuple[int, int]]:
    """At most ``max_ranges`` finest-id ranges that together hold every covered cell.

    The cover is a rectangle of cells; it is split into aligned quad blocks at the
    finest block size that gives no more than about a thousand blocks (each block
    is one contiguous id range), adjacent ranges are merged, and the widest gaps
    are kept open until ``max_ranges`` remain. Only the geometry's bounds are used.
    """
    q = g.quad
    d = 0
    while ((g.gx1 >> d) - (g.gx0 >> d) + 1) * ((g.gy1 >> d) - (g.gy0 >> d) + 1) > 1024:
        d += 1
    qb = q - d
    span = 2 * (FINEST - qb)
    ranges = []
    for bx in range(g.gx0 >> d, (g.gx1 >> d) + 1):
        for by in range(g.gy0 >> d, (g.gy1 >> d) + 1):
            lo = _interleave(bx, by, qb) << span
            ranges.append((lo, lo + (1 << span) - 1))
    ranges.sort()
    merged = [list(ranges[0])]
    for lo, hi in ranges[1:]:
        if lo <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    if len(merged) > max_ranges:
        gaps = sorted(range(1, len(merged)), key=lambda i: merged[i][0] - merged[i - 1][1], reverse=True)
        keep = sorted(gaps[: max_ranges - 1])
        out, start = [], 0
        for i in keep:
            out.append((merged[start][0], merged[i - 1][1]))
            start = i
        out.append((merged[start][0], merged[-1][1]))
        return out
    return [(lo, hi) for lo, hi in merged]


def cover_frame(spark: SparkSession, g: GridQuery) -> DataFrame:
    """The cover of a resolved geometry as a DataFrame of ``cell`` ids (level ``g.level``)."""
    gy = F.explode(F.sequence(F.lit(g.gy0).cast("bigint"), F.lit(g.gy1).cast("bigint")))
    return (
        spark.range(g.gx0, g.gx1 + 1)
        .select(F.col("id").alias("gx"), gy.alias("gy"))
        .select(cell_from_grid(F.col("gx"), F.col("gy"), g.quad).alias("cell"))
    )


def grid_filter(
    indexed: DataFrame,
    geom: str | None,
    level_rows=None,
    exact: bool = False,
    cells_along_diagonal: float = DEFAULT_CELLS_ALONG_DIAGONAL,
    keep_cells: bool = False,
    lon: str = LON,
    lat: str = LAT,
) -> DataFrame:
    """Strategy 2: rows of the indexed table whose level-k cell is in the cover of ``geom``.

    k is the level chosen for the size of the geometry's envelope, and the cover is
    every level-k cell meeting the closed envelope. The plan is

    * a pushed range predicate on the finest cell (``cell_15``), a few literal id
      ranges that hold the cover, so the clustered table skips most blocks;
    * an inner equi-join of ``cell_k`` with the cover cells, broadcast when the
      cover has at most ``MAX_BROADCAST_CELLS`` cells; a larger cover is tested as
      the cell-rectangle predicate it is, which needs no join at all.

    ``exact`` adds the box test, giving Strategy 1's rows through the index.
    """
    spark = indexed.sparkSession
    g = resolve_geometry(spark, geom, level_rows, cells_along_diagonal)
    trip_cols = [c for c in indexed.columns if not c.startswith("cell_")]
    if g.empty:
        out = indexed.where(F.lit(False))
        return out if keep_cells else out.select(*trip_cols)
    finest = F.col(f"cell_{INDEX_LEVELS - 1}")
    ranges = scan_ranges(g)
    pruned = indexed.where(any_of([finest.between(lo, hi) for lo, hi in ranges]))
    key = f"cell_{g.level}"
    if g.cell_count <= MAX_BROADCAST_CELLS:
        cover = cover_frame(spark, g)
        out = pruned.join(F.broadcast(cover), pruned[key] == cover["cell"], "inner").drop(cover["cell"])
    else:
        c = F.col(key)
        out = pruned.where(
            cell_column(c, g.quad).between(g.gx0, g.gx1) & cell_row(c, g.quad).between(g.gy0, g.gy1)
        )
    if exact:
        out = out.where(in_box(F.col(lon), F.col(lat), g.xmin, g.ymin, g.xmax, g.ymax))
    return out if keep_cells else out.select(*trip_cols)


def any_of(conds: list[Column]) -> Column:
    """True where one of the conditions is."""
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
