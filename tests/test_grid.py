import math
import random

from pyspark.sql import functions as F

from pointgrid.functions.grid import (
    FINEST,
    INDEX_LEVELS,
    QUAD_LEVELS,
    cell_at_level,
    cell_column,
    cell_row,
    finest_cell,
    level_edge_m,
)
from pointgrid.operators.layout import index_points
from pointgrid.plans.levels import grid_levels, level_for_diagonal


def gc(x1, y1, x2, y2):
    r = math.radians
    h = math.sin(r(y2 - y1) / 2) ** 2 + math.cos(r(y1)) * math.cos(r(y2)) * math.sin(r(x2 - x1) / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(min(1.0, h)))


def test_quad_levels_increase_and_cells_fit_three_edges():
    assert list(QUAD_LEVELS) == sorted(QUAD_LEVELS)
    for k, q in enumerate(QUAD_LEVELS):
        side = 360.0 / 2**q
        assert gc(0.0, 0.0, side, min(side, 90.0)) <= 3 * level_edge_m(k)


def test_cells_nest_and_round_trip(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(500)]
    pts += [(180.0, 90.0), (-180.0, -90.0), (0.0, 0.0), (-73.98, 40.75)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    idx = index_points(df, "lon", "lat").collect()
    for r in idx:
        for k in range(1, INDEX_LEVELS):
            shift = 2 * (QUAD_LEVELS[k] - QUAD_LEVELS[k - 1])
            assert r[f"cell_{k}"] >> shift == r[f"cell_{k - 1}"]
    back = df.select(
        "lon", "lat", finest_cell("lon", "lat").alias("c")
    ).select("lon", "lat", cell_column(F.col("c"), FINEST).alias("gx"), cell_row(F.col("c"), FINEST).alias("gy")).collect()
    n = 2**FINEST
    for r in back:
        assert r["gx"] == min(math.floor((r["lon"] + 180) / 360 * n), n - 1)
        assert r["gy"] == min(math.floor((r["lat"] + 90) / 360 * n), n // 2 - 1)


def test_invalid_points_get_no_cells(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (1.0, None), (181.0, 0.0), (0.0, 90.5), (float("nan"), 0.0), (0.0, 0.0)], "lon double, lat double"
    )
    got = [r[0] for r in df.select(cell_at_level(finest_cell("lon", "lat"), 12)).collect()]
    assert got[:5] == [None] * 5 and got[5] is not None


def test_points_sharing_a_cell_are_close(spark):
    rnd = random.Random(3)
    base = [(rnd.uniform(-74.3, -73.7), rnd.uniform(40.4, 41.0)) for _ in range(3000)]
    df = spark.createDataFrame(base, "lon double, lat double")
    rows = index_points(df, "lon", "lat").collect()
    for k in (8, 10, 12):
        groups = {}
        for r in rows:
            groups.setdefault(r[f"cell_{k}"], []).append((r["lon"], r["lat"]))
        for members in groups.values():
            a = members[0]
            for b in members[1:]:
                assert gc(a[0], a[1], b[0], b[1]) <= 3 * level_edge_m(k)


def test_a_cell_reads_its_coordinates_only_a_few_times(spark):
    """Spark computes a coordinate's place in the grid again wherever the expression names it."""
    points = spark.createDataFrame([(-73.98, 40.75)], "lon double, lat double").where("lon < 0")
    cells = points.select(finest_cell("lon", "lat").alias("cell"))
    assert cells._jdf.queryExecution().optimizedPlan().expressions().mkString().count("lon#") <= 8
    places = cells.where((cell_column(F.col("cell"), FINEST) > 0) & (cell_row(F.col("cell"), FINEST) > 0))
    assert places.count() == 1


def test_level_table_and_level_rule(spark):
    levels = grid_levels(spark).orderBy("res").collect()
    assert len(levels) == 16 and levels[-1]["edge_length_next"] == 0.0
    for a, b in zip(levels, levels[1:]):
        assert a["edge_length_next"] == b["edge_length"]
    df = spark.createDataFrame([(1588.823,), (29522.765,), (169658.072,), (11441.579,), (0.0,), (2.0e7,), (None,)], "d double")
    got = [r[0] for r in df.select(level_for_diagonal(F.col("d"))).collect()]
    assert got == [12, 9, 7, 10, 15, 2, None]
