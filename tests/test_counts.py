"""What is answered from stored counts equals what the trips themselves give."""

import random
import shutil

from planutil import plan_text
from pointgrid import jobs
from pointgrid.operators.counts import BOUNDS, count_in_boxes


def test_zone_bounds_equal_the_sweeps(spark, sf01):
    bounds = {r.objectid: r for r in jobs.zone_count_grid_bounds(spark, sf01).collect()}
    sweep = {r.objectid: r for r in jobs.strategy_comparison(spark, sf01).collect()}
    assert len(bounds) == 265 and bounds.keys() == sweep.keys()
    for key, r in bounds.items():
        assert (r.level, r.upper) == (sweep[key].level, sweep[key].grid_rows)
        assert r.lower <= sweep[key].box_rows <= r.upper
    zone = jobs.Project(spark, sf01).zone_table().where("objectid = 100").first()
    single = jobs.box_count_bounds(spark, sf01, zone.bbox).first()
    if single.level == bounds[100].level:
        assert (single.lower, single.upper) == (bounds[100].lower, bounds[100].upper)


def test_zone_bounds_read_no_trips(spark, sf01):
    jobs.Project(spark, sf01).rollup_table()
    plan = plan_text(jobs.zone_count_grid_bounds(spark, sf01))
    assert "cell_count_rollup" in plan and "trip_id" not in plan and "trips_indexed" not in plan


def test_blocks_of_points_and_boxes_count_each_point_once(spark):
    rng = random.Random(5)
    points = [(float(rng.randrange(12)), float(rng.randrange(12)), rng.randrange(1, 4)) for _ in range(300)]
    odd = [(None, 1.0, 9), (1.0, float("nan"), 9), (1e300, 1.0, 2)]
    boxes = [(float(x), float(y), float(x + rng.randrange(6)), float(y + rng.randrange(6))) for x in range(8) for y in range(8)] + [(0.0, 0.0, float("inf"), 5.0)]
    found = count_in_boxes(spark.createDataFrame(points + odd, "x double, y double, n int"), spark.createDataFrame(boxes, ", ".join(f"{c} double" for c in BOUNDS)), block_rows=20)
    inside = lambda b: sum(n for x, y, n in points + odd[2:] if b[0] <= x <= b[2] and b[1] <= y <= b[3])
    assert {tuple(r)[:4]: r.n for r in found.collect()} == {b: inside(b) for b in boxes if inside(b)}


def test_request_counts_need_no_stored_trips(spark, data_dir, tmp_path):
    source = shutil.copytree(f"{data_dir}/sf0.001", tmp_path / "tables")
    p = jobs.Project(spark, str(source))
    assert jobs.request_match_counts(spark, str(source)).where("n_trips > 0").count() > 0
    assert p.store.path("trips", p.fingerprint(jobs.TRIPS) + "z") is None


def test_request_costs_need_no_indexed_trips(spark, data_dir, tmp_path):
    source = shutil.copytree(f"{data_dir}/sf0.001", tmp_path / "tables")
    p = jobs.Project(spark, str(source))
    assert jobs.request_level_cost(spark, str(source)).where("n_candidates > 0").count() > 0
    assert p.store.path("trips_indexed", p.fingerprint(jobs.TRIPS) + "i") is None
