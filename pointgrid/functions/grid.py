"""A hierarchical square grid over longitude/latitude with one 64-bit cell id.

Cells are square in degrees. At quad level ``q`` the world is split into
``2^q`` columns of ``360 / 2^q`` degrees and ``2^(q-1)`` rows of the same
height. A cell id is the Morton (z-curve) interleave of column and row with
a marker bit ``1 << 2q`` on top, so

* ids of different levels never collide, and the level can be read from the id;
* the parent of a cell is ``id >> 2``; the level-``q`` cell of a point is its
  finest id shifted right by ``2 * (FINEST - q)``;
* the descendants of a cell are one contiguous range of finest ids, so one
  sort order on the finest id clusters every level at once.

The sixteen index levels 0..15 follow the level table (see ``levels``): level
``k`` uses the coarsest quad level whose cells are at most ``3 * edge_length(k)``
across, corner to corner, so every level-``k`` cell is "about edge_length(k)".
All functions return Column expressions: they run inside whole-stage codegen,
and the same arithmetic is plain SQL in any engine with 64-bit integers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointgrid.functions.distance import EARTH_RADIUS_M

# Number of index levels (0 .. 15), as in the level table.
INDEX_LEVELS = 16
# Radius of the sphere whose surface the level table's cell areas divide.
AUTHALIC_RADIUS_M = 6371007.18


def level_cell_count(res: int) -> int:
    """Number of cells of index level ``res``: 2 + 120 * 7^res."""
    return 2 + 120 * 7**res


def level_cell_area_m2(res: int) -> float:
    """Mean cell area of index level ``res`` in square metres."""
    return 4.0 * math.pi * AUTHALIC_RADIUS_M**2 / level_cell_count(res)


def level_edge_m(res: int) -> float:
    """Mean edge length of index level ``res``: edge of a regular hexagon of the mean area."""
    return math.sqrt(2.0 * level_cell_area_m2(res) / (3.0 * math.sqrt(3.0)))


def _cell_span_m(q: int) -> float:
    """Largest corner-to-corner distance of a quad-level-q cell (a cell at the equator)."""
    d = math.radians(min(360.0 / 2**q, 90.0))
    c = math.cos(d) * math.cos(d)
    return math.acos(max(-1.0, min(1.0, c))) * EARTH_RADIUS_M


def _quad_level(res: int) -> int:
    limit = 3.0 * level_edge_m(res) * 0.999
    q = 1
    while _cell_span_m(q) > limit:
        q += 1
    return q


# Quad level used by each index level 0..15 (coarsest that keeps cells within 3 edges).
QUAD_LEVELS: tuple[int, ...] = tuple(_quad_level(r) for r in range(INDEX_LEVELS))
# The finest quad level: the level of the stored cell id.
FINEST = QUAD_LEVELS[-1]

# For every byte: its bits moved to the even places of 16 bits, and its even bits gathered in the low half.
_SPREAD = [sum((byte >> i & 1) << 2 * i for i in range(8)) for byte in range(256)]
_COMPACT = [sum((byte >> 2 * i & 1) << i for i in range(4)) for byte in range(256)]


def _by_byte(v: Column, table: list[int], count: int, width: int) -> Column:
    """The entries of a 256-entry table for the lowest ``count`` bytes of ``v``, joined at ``width`` bits each.

    Spark evaluates ``v`` wherever an expression names it, so it is named once per byte. Shifting and
    masking step by step would double the number of evaluations with every step.
    """
    entries = F.expr(f"array({', '.join(f'{entry}L' for entry in table)})")
    out = None
    for i in range(count):
        part = entries[F.shiftright(v, 8 * i).bitwiseAND(F.lit(0xFF)).cast("int")]
        out = part if out is None else out.bitwiseOR(F.shiftleft(part, width * i))
    return out


def _spread(v: Column) -> Column:
    """Move bit i of a 32-bit value to bit 2i."""
    return _by_byte(v, _SPREAD, 4, 16)


def _compact(v: Column) -> Column:
    """Inverse of ``_spread``: gather the even bits of a value."""
    return _by_byte(v, _COMPACT, 8, 4)


def column_at_finest(lon: Column) -> Column:
    """Grid column of a longitude at the finest level (valid for -180 <= lon <= 180)."""
    n = 2**FINEST
    return F.least(F.floor((lon + F.lit(180.0)) / F.lit(360.0) * F.lit(float(n))), F.lit(n - 1))


def row_at_finest(lat: Column) -> Column:
    """Grid row of a latitude at the finest level (valid for -90 <= lat <= 90)."""
    n = 2**FINEST
    return F.least(
        F.floor((lat + F.lit(90.0)) / F.lit(360.0) * F.lit(float(n))), F.lit(n // 2 - 1)
    )


def cell_from_grid(gx: Column, gy: Column, q: int) -> Column:
    """Cell id of grid column ``gx`` and row ``gy`` at quad level ``q``."""
    return (
        F.lit(1 << (2 * q))
        .bitwiseOR(_spread(gx.cast("bigint")))
        .bitwiseOR(F.shiftleft(_spread(gy.cast("bigint")), 1))
    )


def valid_point(lon: Column | str, lat: Column | str) -> Column:
    """True for a point with -180 <= lon <= 180 and -90 <= lat <= 90 (NULL/NaN give false)."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return F.coalesce(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0), F.lit(False))


def finest_cell(lon: Column | str, lat: Column | str) -> Column:
    """Finest cell id of a point; NULL for a NULL or out-of-range coordinate."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return F.when(
        valid_point(lon, lat),
        cell_from_grid(column_at_finest(lon), row_at_finest(lat), FINEST),
    )


def coarsen(cell: Column | str, from_q: int, to_q: int) -> Column:
    """Ancestor id at quad level ``to_q`` of a cell id of quad level ``from_q``."""
    cell = F.col(cell) if isinstance(cell, str) else cell
    return F.shiftright(cell, 2 * (from_q - to_q)) if from_q != to_q else cell


def cell_at_level(finest: Column | str, level: int) -> Column:
    """Index-level-``level`` cell id from a finest cell id."""
    return coarsen(finest, FINEST, QUAD_LEVELS[level])


def quad_level_of(level: Column) -> Column:
    """Quad level of an index-level column (NULL stays NULL)."""
    return F.element_at(F.array(*[F.lit(q) for q in QUAD_LEVELS]), level.cast("int") + 1)


def cell_column(cell: Column, q: int) -> Column:
    """Grid column of a cell id of quad level ``q``."""
    return _compact(cell.bitwiseAND(F.lit((1 << (2 * q)) - 1)))


def cell_row(cell: Column, q: int) -> Column:
    """Grid row of a cell id of quad level ``q``."""
    return _compact(F.shiftright(cell.bitwiseAND(F.lit((1 << (2 * q)) - 1)), 1))


def grid_position(cell: Column, q: Column) -> tuple[Column, Column]:
    """Grid column and row of a cell id whose quad level is given as a column."""
    place = cell - shift_left(F.lit(1).cast("bigint"), q * 2)
    return _compact(place), _compact(F.shiftright(place, 1))


def cover_bounds(
    xmin: Column, ymin: Column, xmax: Column, ymax: Column, q: Column
) -> dict[str, Column]:
    """Column and row range, at quad level ``q`` (a column), of the cells meeting a box.

    The box is closed. It is clipped to the valid range first, since no indexed
    point lies outside it; a box wholly outside gives an empty range (x0 > x1).
    Bounds are computed with the same arithmetic as the points' cells, so every
    point inside the box lies in a covered cell.
    """
    def bounds(b: Column) -> Column:
        x0, y0, x1, y1 = b["xmin"], b["ymin"], b["xmax"], b["ymax"]
        shift = F.lit(FINEST) - b["q"]
        inside = (
            (x0 <= F.lit(180.0)) & (x1 >= F.lit(-180.0)) & (y0 <= F.lit(90.0)) & (y1 >= F.lit(-90.0))
            & (x0 <= x1) & (y0 <= y1)
        )
        return F.when(
            inside,
            F.struct(
                shift_right(column_at_finest(F.greatest(x0, F.lit(-180.0))), shift).alias("gx0"),
                shift_right(column_at_finest(F.least(x1, F.lit(180.0))), shift).alias("gx1"),
                shift_right(row_at_finest(F.greatest(y0, F.lit(-90.0))), shift).alias("gy0"),
                shift_right(row_at_finest(F.least(y1, F.lit(90.0))), shift).alias("gy1"),
            ),
        )

    b = let(F.struct(xmin.alias("xmin"), ymin.alias("ymin"), xmax.alias("xmax"), ymax.alias("ymax"),
                     q.cast("int").alias("q")), bounds)
    return {n: b[n] for n in ("gx0", "gx1", "gy0", "gy1")}


def shift_right(value: Column, bits: Column) -> Column:
    """``value >> bits`` with the bit count given as a column."""
    return F.call_function("shiftright", value, bits.cast("int"))


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` with the bit count given as a column."""
    return F.call_function("shiftleft", value, bits.cast("int"))


def let(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once.

    Used for per-geometry expressions that refer to one sub-result many times
    (level choice, cover bounds, tile ranges): without the binding the optimizer
    may copy the sub-result into every reference and the generated code grows
    with the product of the references.
    """
    return F.element_at(F.transform(F.array(value), fn), 1)


def clamp_lon(lon: Column) -> Column:
    """Longitude clamped to [-180, 180] (monotone, so box containment is kept)."""
    return F.least(F.greatest(lon, F.lit(-180.0)), F.lit(180.0))


def clamp_lat(lat: Column) -> Column:
    """Latitude clamped to [-90, 90]."""
    return F.least(F.greatest(lat, F.lit(-90.0)), F.lit(90.0))


def cell_from_grid_dynamic(gx: Column, gy: Column, q: Column) -> Column:
    """``cell_from_grid`` with the quad level given as a column."""
    return (
        shift_left(F.lit(1).cast("bigint"), q * 2)
        .bitwiseOR(_spread(gx.cast("bigint")))
        .bitwiseOR(F.shiftleft(_spread(gy.cast("bigint")), 1))
    )
