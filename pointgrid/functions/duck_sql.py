"""The library's column rules as DuckDB SQL text, for stating results in plain SQL.

Each helper renders the same arithmetic as the Spark column expression of the
same name, so a query's reference SQL computes identical doubles and cell ids.
"""

from __future__ import annotations

from pointgrid.functions.distance import EARTH_RADIUS_M
from pointgrid.functions.grid import FINEST, QUAD_LEVELS
from pointgrid.functions.wkt import PAIR
from pointgrid.plans.levels import default_level_rows

_SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
           (2, 0x3333333333333333), (1, 0x5555555555555555))


def xs(geom: str) -> str:
    return f"TRY_CAST(regexp_extract_all({geom}, '{PAIR}', 1) AS DOUBLE[])"


def ys(geom: str) -> str:
    return f"TRY_CAST(regexp_extract_all({geom}, '{PAIR}', 2) AS DOUBLE[])"


def envelope_cols(geom: str) -> str:
    """xmin, ymin, xmax, ymax of a WKT text (NULL without pairs)."""
    return (
        f"list_min({xs(geom)}) AS xmin, list_min({ys(geom)}) AS ymin, "
        f"list_max({xs(geom)}) AS xmax, list_max({ys(geom)}) AS ymax"
    )


def plain7(v: str) -> str:
    return f"CAST(TRY_CAST({v} AS DECIMAL(38,7)) AS VARCHAR)"


def rectangle(x0: str, y0: str, x1: str, y1: str) -> str:
    a, b, c, d = plain7(x0), plain7(y0), plain7(x1), plain7(y1)
    return (
        f"('POLYGON ((' || {a} || ' ' || {b} || ', ' || {a} || ' ' || {d} || ', ' || {c} || ' ' || {d}"
        f" || ', ' || {c} || ' ' || {b} || ', ' || {a} || ' ' || {b} || '))')"
    )


def great_circle(x1: str, y1: str, x2: str, y2: str) -> str:
    h = (
        f"(pow(sin((radians({y2}) - radians({y1})) / 2), 2) + cos(radians({y1})) * cos(radians({y2})) "
        f"* pow(sin((radians({x2}) - radians({x1})) / 2), 2))"
    )
    return f"({2 * EARTH_RADIUS_M!r} * asin(sqrt(CASE WHEN {h} > 1.0 THEN 1.0 WHEN {h} < 0.0 THEN 0.0 ELSE {h} END)))"


def level_case(diag: str, cells: float = 100) -> str:
    t = f"(({diag}) / {2.0 * cells!r})"
    whens = " ".join(f"WHEN {t} >= {nxt!r} AND {t} <= {edge!r} THEN {res}" for res, edge, nxt in default_level_rows())
    return f"CAST(CASE {whens} END AS BIGINT)"


def quad_of(level: str) -> str:
    return f"CAST(list_extract([{', '.join(str(q) for q in QUAD_LEVELS)}], CAST({level} AS INTEGER) + 1) AS INTEGER)"


def _spread(v: str) -> str:
    for s, m in _SPREAD:
        v = f"((({v}) | (({v}) << {s})) & {m})"
    return v


def cell_from_grid(gx: str, gy: str, q: str) -> str:
    return f"((CAST(1 AS BIGINT) << (2 * ({q}))) | {_spread(f'CAST({gx} AS BIGINT)')} | ({_spread(f'CAST({gy} AS BIGINT)')} << 1))"


def column_finest(lon: str) -> str:
    n = 2**FINEST
    return f"least(CAST(floor(({lon} + 180.0) / 360.0 * {float(n)!r}) AS BIGINT), {n - 1})"


def row_finest(lat: str) -> str:
    n = 2**FINEST
    return f"least(CAST(floor(({lat} + 90.0) / 360.0 * {float(n)!r}) AS BIGINT), {n // 2 - 1})"


def valid(lon: str, lat: str) -> str:
    return f"coalesce({lon} BETWEEN -180.0 AND 180.0 AND {lat} BETWEEN -90.0 AND 90.0 AND NOT isnan({lon}) AND NOT isnan({lat}), false)"


def finest_cell(lon: str, lat: str) -> str:
    return f"CASE WHEN {valid(lon, lat)} THEN {cell_from_grid(column_finest(lon), row_finest(lat), str(FINEST))} END"


def cell_at(finest: str, level: int) -> str:
    return f"({finest} >> {2 * (FINEST - QUAD_LEVELS[level])})"


def grid_x(lon: str, q: str) -> str:
    """Grid column at quad level q of a clipped longitude."""
    return f"({column_finest(f'least(greatest({lon}, -180.0), 180.0)')} >> ({FINEST} - ({q})))"


def grid_y(lat: str, q: str) -> str:
    return f"({row_finest(f'least(greatest({lat}, -90.0), 90.0)')} >> ({FINEST} - ({q})))"


def inside_world(x0: str, y0: str, x1: str, y1: str) -> str:
    return f"({x0} <= 180.0 AND {x1} >= -180.0 AND {y0} <= 90.0 AND {y1} >= -90.0)"
