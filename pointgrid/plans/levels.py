"""The level table and the choice of a grid level from the size of a query box.

The level table has one row per index level ``res`` 0..15 with the cell count,
mean cell area (m2), mean edge length (m) and the next finer level's edge
length (0 after the last level). A query box is given the largest level whose
edges bracket ``diagonal / (2 * cells_along_diagonal)``; with the default 100
cells this is ``edge_length_next <= diagonal / 200 <= edge_length``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pointgrid.functions.distance import great_circle_m
from pointgrid.functions.grid import (
    AUTHALIC_RADIUS_M,
    let,
    INDEX_LEVELS,
    level_cell_area_m2,
    level_edge_m,
)

# Cells aimed at along the diagonal of a query box.
DEFAULT_CELLS_ALONG_DIAGONAL = 100

LEVEL_COLUMNS = ("res", "num_cells", "cell_area", "edge_length", "edge_length_next")


def grid_levels(spark: SparkSession) -> DataFrame:
    """The 16-row level table, computed with Spark from the level formulas."""
    res = F.col("id")
    num_cells = (F.lit(2) + F.lit(120) * F.pow(F.lit(7.0), res)).cast("bigint")
    area = F.lit(4.0 * 3.141592653589793 * AUTHALIC_RADIUS_M**2) / num_cells
    edge = F.sqrt(F.lit(2.0) * area / F.lit(3.0 * 3.0**0.5))
    w = Window.orderBy("res")
    return (
        spark.range(INDEX_LEVELS)
        .select(res.alias("res"), num_cells.alias("num_cells"), area.alias("cell_area"), edge.alias("edge_length"))
        .withColumn("edge_length_next", F.lead("edge_length", 1, 0.0).over(w))
        .select(*LEVEL_COLUMNS)
    )


def level_rows(levels: DataFrame) -> list[tuple[int, float, float]]:
    """(res, edge_length, edge_length_next) of a level table, finest first (16 rows)."""
    rows = levels.select("res", "edge_length", "edge_length_next").collect()
    if len(rows) > 64:
        raise ValueError("a level table has one row per grid level")
    return sorted(((int(r[0]), float(r[1]), float(r[2])) for r in rows), reverse=True)


def default_level_rows() -> list[tuple[int, float, float]]:
    """The rows of ``grid_levels`` without running a job, finest first."""
    edges = [level_edge_m(r) for r in range(INDEX_LEVELS)]
    nxt = edges[1:] + [0.0]
    return sorted(((r, edges[r], nxt[r]) for r in range(INDEX_LEVELS)), reverse=True)


def level_for_diagonal(
    diagonal_m: Column,
    rows: list[tuple[int, float, float]] | None = None,
    cells_along_diagonal: float = DEFAULT_CELLS_ALONG_DIAGONAL,
) -> Column:
    """Largest level with edge_length_next <= diagonal/(2*cells) <= edge_length.

    The level table is tiny and fixed, so the rule is one CASE expression over
    its literal edges rather than a join: it stays in whole-stage codegen and
    needs no shuffle however many geometries are sized at once.
    """
    rows = rows or default_level_rows()

    def rule(target: Column) -> Column:
        expr = None
        for res, edge, nxt in rows:
            cond = (target >= F.lit(nxt)) & (target <= F.lit(edge))
            expr = F.when(cond, F.lit(res).cast("bigint")) if expr is None else expr.when(cond, F.lit(res).cast("bigint"))
        return expr

    return let(diagonal_m / F.lit(2.0 * cells_along_diagonal), rule)


def envelope_diagonal(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Great-circle length in metres of the diagonal (xmin, ymin) to (xmax, ymax)."""
    return great_circle_m(xmin, ymin, xmax, ymax)


def with_levels(
    df: DataFrame,
    rows: list[tuple[int, float, float]] | None = None,
    cells_along_diagonal: float = DEFAULT_CELLS_ALONG_DIAGONAL,
    prefix: str = "",
) -> DataFrame:
    """Add ``diagonal_m`` and ``level`` to a frame with xmin, ymin, xmax, ymax columns."""
    d = envelope_diagonal(
        F.col(f"{prefix}xmin"), F.col(f"{prefix}ymin"), F.col(f"{prefix}xmax"), F.col(f"{prefix}ymax")
    )
    return df.withColumn("diagonal_m", d).withColumn(
        "level", level_for_diagonal(F.col("diagonal_m"), rows, cells_along_diagonal)
    )


def level_sql_case(diagonal_sql: str, rows: list[tuple[int, float, float]] | None = None,
                   cells_along_diagonal: float = DEFAULT_CELLS_ALONG_DIAGONAL) -> str:
    """The level rule as SQL text over a diagonal expression."""
    rows = rows or default_level_rows()
    t = f"(({diagonal_sql}) / {2.0 * cells_along_diagonal!r})"
    whens = " ".join(
        f"WHEN {t} BETWEEN {nxt!r} AND {edge!r} THEN CAST({res} AS BIGINT)" for res, edge, nxt in rows
    )
    return f"CASE {whens} END"


__all__ = [
    "DEFAULT_CELLS_ALONG_DIAGONAL",
    "LEVEL_COLUMNS",
    "grid_levels",
    "level_rows",
    "default_level_rows",
    "level_for_diagonal",
    "envelope_diagonal",
    "with_levels",
    "level_sql_case",
    "level_cell_area_m2",
]
