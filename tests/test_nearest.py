"""Nearest trips against a full sort by distance."""

import math
import random

import pytest
from pyspark.sql import Row

from pointgrid import jobs
from pointgrid.operators.layout import layout_plan
from pointgrid.plans import nearest
from pointgrid.plans.nearest import nearest_trips
from planutil import plan_text

SCHEMA = "trip_id long, pickup_longitude double, pickup_latitude double"


def distance(x1, y1, x2, y2):
    p, q, dx = math.radians(y1), math.radians(y2), math.radians(x2 - x1)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(dx / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(min(1.0, h)))


def check(found, centres, trips, k):
    places = {t: (x, y) for t, x, y in trips if x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90}
    by_centre = {}
    for r in found:
        by_centre.setdefault((r.x, r.y), []).append(r)
    for centre in centres:
        rows = sorted(by_centre.get(centre, []), key=lambda r: r["rank"])
        nearest = sorted(distance(*centre, *place) for place in places.values())[:k]
        assert [r["rank"] for r in rows] == list(range(1, len(nearest) + 1))
        assert len({r.trip_id for r in rows}) == len(rows)
        for r, d in zip(rows, nearest):
            assert r.distance_m == pytest.approx(d, rel=1e-6, abs=1e-3)
            assert r.distance_m == pytest.approx(distance(*centre, *places[r.trip_id]), rel=1e-6, abs=1e-3)


@pytest.mark.parametrize("k", [1, 10, 2000])
def test_equals_a_full_sort_everywhere_on_the_globe(spark, k):
    """Made-up trips: a city, a crowded stand, the antimeridian, both poles, re-sent rows and unusable fixes."""
    rng = random.Random(k)
    trips = [(i, rng.gauss(-73.9, 0.05), rng.gauss(40.7, 0.05)) for i in range(600)]
    trips += [(1000 + i, -73.95, 40.75) for i in range(300)] + [(2000 + i, rng.choice([-1, 1]) * rng.uniform(179.9, 180), rng.uniform(-1, 1)) for i in range(40)]
    trips += [(3000 + i, rng.uniform(-180, 180), rng.choice([-1, 1]) * rng.uniform(89, 90)) for i in range(40)]
    sent = trips + trips[:200] * 2 + [(4000, None, 40.0), (4001, 200.0, 10.0), (4002, 0.0, math.inf)]
    centres = [(-73.95, 40.75), (-73.9, 40.7), (180.0, 0.0), (-180.0, 0.5), (0.0, 90.0), (13.0, -89.9), (0.0, 0.0), (100.0, -40.0), (-73.2, 40.1)]
    found = nearest_trips(spark.createDataFrame(centres, "x double, y double"), spark.createDataFrame(sent, SCHEMA), k).collect()
    check(found, centres, trips, k)


def test_requests_share_the_answer_of_their_centre(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    p = jobs.Project(spark, source)
    rows = jobs.nearest_trips(spark, source, 3).collect()
    boxes = {r.request_id: ((r.xmin + r.xmax) / 2, (r.ymin + r.ymax) / 2) for r in jobs.request_envelopes(spark, source).collect() if r.xmin is not None}
    boxes = {i: c for i, c in boxes.items() if abs(c[0]) <= 180 and abs(c[1]) <= 90}
    trips = {(t.trip_id, t.pickup_longitude, t.pickup_latitude) for t in p.trips_raw().collect()}
    assert {r.request_id for r in rows} == boxes.keys()
    for request, centre in boxes.items():
        own = [Row(x=centre[0], y=centre[1], rank=r["rank"], trip_id=r.trip_id, distance_m=r.distance_m) for r in rows if r.request_id == request]
        check(own, [centre], trips, 3)


def test_no_trips_no_rows(spark):
    centres = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    assert nearest_trips(centres, spark.createDataFrame([], SCHEMA)).isEmpty()


def test_more_centres_are_searched_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CENTRES_PER_TASK", 1)
    trips = spark.createDataFrame([(i, i / 10, i / 20) for i in range(50)], SCHEMA)
    centres = spark.createDataFrame([(i / 7, i / 9) for i in range(123)], "x double, y double")
    found = nearest_trips(centres, trips, 3)
    assert ", 123), REPARTITION_BY_NUM" in plan_text(found)
    assert found.count() == 3 * 123


def test_a_larger_table_has_more_files_not_larger_sorts():
    gigabyte = 1 << 30
    assert layout_plan(60 * gigabyte, 12)[0] == 10 * layout_plan(6 * gigabyte, 12)[0]
    assert 6 * gigabyte / layout_plan(6 * gigabyte, 12)[0] <= 128 << 20
