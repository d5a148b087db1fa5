"""Points in polygons against plain ray casting over every edge."""

import math
import random
import re
from statistics import median

import pytest

from planutil import plan_text
from pointgrid import jobs
from pointgrid.boxes import LARGE_BOX, MID_BOX, SHAPE_WITH_HOLE, SMALL_BOX
from pointgrid.functions.wkt import NUMBER
from pointgrid.operators.filters import box_filter, polygon_filter
from pointgrid.operators.outlines import outline_tiles, with_outline


def parse(text):
    """Polygons of rings of corners; None for anything but a complete POLYGON or MULTIPOLYGON."""
    kind = re.match(r"\s*(MULTI)?POLYGON\s*Z?\s*\(", text or "", re.I)
    nesting = re.sub("[^()]", "", text or "")
    if not kind or not re.fullmatch(r"\((\((\(\))+\))+\)" if kind[1] else r"\((\(\))+\)", nesting):
        return None
    pairs = lambda ring: [(float(x), float(y)) for x, y in re.findall(rf"({NUMBER})\s+({NUMBER})", ring)]
    return [[pairs(r) for r in re.split(r"\)\s*,\s*\(", p)] for p in re.split(r"\)\s*\)\s*,\s*\(\s*\(", text)]


def in_ring(ring, x, y):
    """(inside, on an edge)"""
    inside = on = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x1 + (y - y1) / (y2 - y1) * (x2 - x1) > x:
            inside = not inside
        aside = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        on |= aside == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
    return inside, on


def holds(polygons, x, y):
    if polygons is None or x is None or y is None or math.isnan(x) or math.isnan(y):
        return False
    for rings in polygons:
        found = [in_ring(r, x, y) for r in rings]
        if any(on for _, on in found) or (found[0][0] and not any(inside for inside, _ in found[1:])):
            return True
    return False


@pytest.fixture(scope="module")
def project(spark, sf01):
    return jobs.Project(spark, sf01)


@pytest.mark.parametrize("geom", [SMALL_BOX, MID_BOX, LARGE_BOX])
def test_upright_rectangles_give_the_box_filters_rows(project, geom):
    points = project.point_table()
    assert sorted(map(str, polygon_filter(points, geom).collect())) == sorted(map(str, box_filter(points, geom).collect()))


def test_a_shape_with_a_hole_equals_plain_ray_casting(project):
    points = project.point_table()
    shape = parse(SHAPE_WITH_HOLE)
    expected = [str(r) for r in points.collect() if holds(shape, r.pickup_longitude, r.pickup_latitude)]
    found = polygon_filter(points, SHAPE_WITH_HOLE.lower().replace(",", " ,\n"))
    assert sorted(map(str, found.collect())) == sorted(expected)
    assert "GreaterThanOrEqual(pickup_longitude,-74.1)" in plan_text(polygon_filter(points, SHAPE_WITH_HOLE))


@pytest.mark.parametrize("geom", [None, "", "POINT (-73.9 40.7)", "POLYGON ((-75 40, -73 40, -73 41, -75 41)", "MULTIPOLYGON ((-75 40, -73 40, -73 41))", "POLYGON EMPTY"])
def test_other_texts_give_no_rows(project, geom):
    assert polygon_filter(project.point_table(), geom).isEmpty()


def star(rng, x, y, size, corners):
    """A made-up jagged outline around a point."""
    angles = sorted(rng.random() * 2 * math.pi for _ in range(corners))
    return ", ".join(f"{x + size * (r := 0.3 + rng.random()) * math.cos(a):.4f} {y + size * r * math.sin(a):.4f}" for a in angles)


def test_made_up_outlines_of_all_sizes_equal_plain_ray_casting(spark):
    rng = random.Random(7)
    shapes = [f"POLYGON (({star(rng, rng.uniform(-3, 3), rng.uniform(-3, 3), 10 ** rng.uniform(-2, 0.5), n)}))" for n in (3, 4, 9, 40, 900)]
    shapes += ["POLYGON ((-2 -2, 2 -2, 2 2, -2 2), (-1 -1, 1 -1, 1 1, -1 1), (0 0, 1.5 0, 1.5 1.5, 0 1.5))", "POLYGON ((179 80, 180 80, 180 90, 179 90))"]
    shapes += ["MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1)), ((0.5 0.5, 3 0.5, 3 3)))", "POLYGON ((1 1, 2 2))", "POLYGON ((5 5, 5 5))", None, "POLYGON ((0 0, 1 1", ""]
    # Corners, edge points and repeated points are among them.
    points = [(rng.uniform(-4, 4), rng.uniform(-4, 4)) for _ in range(1500)] + [(x / 2, y / 2) for x in range(-6, 7) for y in range(-6, 7)] * 2
    points += [(180.0, 85.0), (200.0, 85.0), (None, 1.0), (1.0, math.nan), (math.nan, 85.0), (179.5, 95.0)]
    frame = spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(points)], "i int, x double, y double")
    parsed = [parse(s) for s in shapes]
    for order in (range(len(shapes)), reversed(range(len(shapes)))):
        outlines = [(n, shapes[k], parsed[k]) for n, k in enumerate(order)]
        tiles = outline_tiles(spark.createDataFrame([o[:2] for o in outlines], "objectid int, the_geom string"))
        found = {r.i: r.o for r in with_outline(frame, tiles, "x", "y", "o").collect()}
        assert found == {i: next((n for n, _, p in outlines if holds(p, x, y)), None) for i, (x, y) in enumerate(points)}


def test_trip_zones_equal_plain_ray_casting(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    project = jobs.Project(spark, source)
    outlines = sorted((r.objectid, parse(r.the_geom)) for r in project.zones_raw().select("objectid", "the_geom").collect() if parse(r.the_geom))
    boxes = [(i, p, [f(c[k] for r in sum(p, []) for c in r) for k in (0, 1) for f in (min, max)]) for i, p in outlines]

    def zone(x, y):
        near = ((i, p) for i, p, (x0, x1, y0, y1) in boxes if x is not None and y is not None and x0 <= x <= x1 and y0 <= y <= y1)
        return next((i for i, p in near if holds(p, x, y)), None)

    trips = project.trips_raw().collect()
    expected = [(t.trip_id, t.pu_location_id, t.do_location_id, zone(t.pickup_longitude, t.pickup_latitude), zone(t.dropoff_longitude, t.dropoff_latitude)) for t in trips]
    assert sorted(map(str, map(tuple, jobs.trip_zones(spark, source).collect()))) == sorted(map(str, expected))


def test_zone_flows_count_every_trip_once_and_give_exact_medians(spark, data_dir):
    source = f"{data_dir}/odd"
    zoned = {r.trip_id: (r.pickup_objectid, r.dropoff_objectid) for r in jobs.trip_zones(spark, source).collect()}
    durations = {}
    for t in {t.trip_id: t for t in jobs.Project(spark, source).trips_raw().collect()}.values():
        if None not in zoned[t.trip_id]:
            took = (t.dropoff_datetime - t.pickup_datetime).total_seconds() if t.dropoff_datetime else -1
            durations.setdefault(zoned[t.trip_id], []).append(took)
    rows = {(r.from_objectid, r.to_objectid): r for r in jobs.zone_flows(spark, source).collect()}
    assert rows.keys() == durations.keys()
    for pair, took in durations.items():
        known = [s for s in took if s >= 0]
        assert rows[pair].n_trips == len(took)
        assert rows[pair].median_seconds == (pytest.approx(median(known), abs=1e-9) if known else None)
