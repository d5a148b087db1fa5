"""The clean point table, the sample and the zone file."""

import csv
import math

from pyspark.sql import functions as F

from planutil import plan_text
from pointgrid import jobs
from pointgrid.boxes import MID_BOX, SMALL_BOX
from pointgrid.operators.filters import box_filter
from pointgrid.operators.layout import index_points
from pointgrid.plans.cleaning import judged_trips


def bag(rows):
    out = {}
    for r in map(str, rows):
        out[r] = out.get(r, 0) + 1
    return out


def test_every_trip_is_kept_or_quarantined_once(spark, sf01):
    raw = jobs.Project(spark, sf01).trips_raw()
    clean, rejected = jobs.clean_trips(spark, sf01), jobs.quarantined_trips(spark, sf01)
    assert clean.columns == raw.columns and rejected.columns == [*raw.columns, "reason"]
    rows = {r.trip_id: r for r in raw.collect()}
    usable = lambda x, y: x is not None and y is not None and not math.isnan(x) and abs(x) <= 180 and abs(y) <= 90 and (x, y) != (0, 0)
    good = {i for i, r in rows.items() if usable(r.pickup_longitude, r.pickup_latitude)}
    assert bag(clean.collect()) == bag(r for i, r in rows.items() if i in good)
    assert sorted(r.trip_id for r in rejected.collect()) == sorted(rows.keys() - good)
    assert rejected.where("reason is null").isEmpty()
    report = jobs.cleaning_report(spark, sf01).first()
    assert report.rows_read == raw.count() == report.repeated + report.rejected + report.kept and report.kept == len(good)
    again = judged_trips(clean)
    assert again.where("reason is not null").isEmpty() and bag(again.drop("reason").collect()) == bag(clean.collect())
    assert index_points(clean).where("cell_0 is null or cell_15 is null").isEmpty()


def test_copies_that_differ_leave_a_usable_one(spark):
    rows = [(1, None, 40.0), (1, -73.0, 40.0), (2, 0.0, 0.0), (3, 200.0, 1.0), (4, math.nan, 1.0), (5, 0.0, 1.0)]
    judged = judged_trips(spark.createDataFrame(rows, "trip_id long, pickup_longitude double, pickup_latitude double"))
    reasons = {r.trip_id: (r.pickup_longitude, r.reason) for r in judged.where("trip_id <> 4").collect()}
    assert reasons == {1: (-73.0, None), 2: (0.0, "device had no position"), 3: (200.0, "outside the world"), 5: (0.0, None)}
    assert judged.where("trip_id = 4").first().reason == "no fix"


def test_only_repeated_trips_are_brought_together(spark):
    rows = [(i, -73.0, 40.0) for i in range(500)] + [(7, None, 40.0), (None, -73.0, 40.0), (None, -73.0, 40.0)]
    judged = judged_trips(spark.createDataFrame(rows, "trip_id long, pickup_longitude double, pickup_latitude double"))
    assert sorted(map(str, judged.collect())) == sorted(f"Row(trip_id={i}, pickup_longitude=-73.0, pickup_latitude=40.0, reason=None)" for i in [*range(500), None])
    assert "LeftAnti" in plan_text(judged)


def test_sample_filter_reads_the_stored_sample(spark, sf01):
    points = jobs.Project(spark, sf01).point_table()
    assert bag(jobs.sample_box_filter(spark, sf01).collect()) == bag(box_filter(points, MID_BOX).collect())
    small, mid = (bag(jobs.sample_box_filter(spark, sf01, geom, 1000).collect()) for geom in (SMALL_BOX, MID_BOX))
    every, total = bag(box_filter(points, MID_BOX).collect()), points.count()
    assert all(mid.get(r, 0) >= n for r, n in small.items()) and all(every.get(r, 0) >= n for r, n in mid.items())
    assert sum(every.values()) - (total - 1000) <= sum(mid.values()) <= 1000


def write_csv(path, names, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([names, *rows])


def test_zone_file_gives_the_zone_table_in_any_column_order(spark, sf01, tmp_path):
    zones = jobs.Project(spark, sf01).zones_raw().collect()
    header = {"OBJECTID": "objectid", "zone": "zone", "LocationID": "location_id", "borough": "borough", "the_geom": "the_geom"}
    expected = bag(jobs.build_zones(spark, sf01).replace("", None).collect())
    for number, names in enumerate((list(header), ["the_geom", "borough", "Remark", "LocationID", "zone", "OBJECTID"])):
        path = str(tmp_path / f"{number}.csv")
        write_csv(path, names, [[r[header[n]] if n in header else "x, y" for n in names] for r in zones])
        assert bag(jobs.load_zone_file(spark, path).collect()) == expected


def test_zone_file_texts_come_back_unchanged(spark, tmp_path):
    """Made-up names with everything that CSV treats specially."""
    names = ['a "quoted", name', "two\nlines", "back\\slash\\", " blanks ", "\\", "é 東京", "", '"', "tab\t", "cr\r\nlf"]
    write_csv(str(tmp_path / "zones.csv"), ["OBJECTID", "zone", "LocationID", "borough", "the_geom"], [[i, n, 1, n, "POLYGON ((0 0, 1 1))"] for i, n in enumerate(names)])
    rows = jobs.load_zone_file(spark, str(tmp_path / "zones.csv")).orderBy("objectid").collect()
    assert [r.zone for r in rows] == [r.borough for r in rows] == [n or None for n in names]


def test_rectangles_are_plain_numbers_whatever_the_arithmetic_mode(spark):
    from pointgrid.functions.wkt import bbox_wkt

    frame = spark.createDataFrame([("POLYGON ((0 0.0000002, -0.00000004 1e-7, 1234567.5 3))",)], "g string")
    texts = set()
    for mode in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", mode)
        texts.add(frame.select(bbox_wkt("g")).first()[0])
    spark.conf.unset("spark.sql.ansi.enabled")
    assert len(texts) == 1 and "E" not in texts.pop().replace("POLYGON", "")
