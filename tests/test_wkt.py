import math

from pyspark.sql import functions as F

from pointgrid.functions.distance import great_circle_m
from pointgrid.functions.wkt import bbox_wkt, envelope, envelope_map, with_envelope

TEXTS = [
    ("POLYGON ((10 20, 30 40, 10 20))", (10.0, 20.0, 30.0, 40.0)),
    ("POLYGON ((10 20,30 40,10 20))", (10.0, 20.0, 30.0, 40.0)),
    ("polygon((10 20,30 40,10 20))", (10.0, 20.0, 30.0, 40.0)),
    ("POINT (5 -5)", (5.0, -5.0, 5.0, -5.0)),
    ("POINT(0 0)", (0.0, 0.0, 0.0, 0.0)),
    ("POINT (1.5e-05 -7.382688e+01)", (0.000015, -73.82688, 0.000015, -73.82688)),
    ("POLYGON Z ((1 2 3, 4 5 6, 1 2 3))", (1.0, 2.0, 4.0, 5.0)),
    ("MULTIPOLYGON (((1 1, 2 2, 1 1)), ((-3 4, 5 -6, -3 4)))", (-3.0, -6.0, 5.0, 4.0)),
    ("POLYGON ((1 1, 2 2, 3", (1.0, 1.0, 2.0, 2.0)),
    ("NOT A GEOMETRY", (None, None, None, None)),
    ("", (None, None, None, None)),
    (None, (None, None, None, None)),
]


def test_envelope_of_edge_texts(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TEXTS)], "i int, g string")
    rows = {r["i"]: r for r in with_envelope(df, "g").collect()}
    for i, (_, want) in enumerate(TEXTS):
        r = rows[i]
        assert (r["xmin"], r["ymin"], r["xmax"], r["ymax"]) == want, TEXTS[i][0]


def test_envelope_struct_and_map_agree(spark):
    df = spark.createDataFrame([(t,) for t, _ in TEXTS], "g string")
    for r in df.select(envelope("g").alias("e"), envelope_map("g").alias("m")).collect():
        if r["m"] is None:
            assert r["e"]["xmin"] is None
        else:
            assert r["m"]["xmin"] == r["e"]["xmin"] and r["m"]["ymax"] == r["e"]["ymax"]


def test_bbox_text_rounds_to_seven_decimals(spark):
    df = spark.createDataFrame(
        [("POLYGON ((-73.98300004 40.7, -73.9 40.71234567891))",), ("POINT (-0.00000001 0.1)",), ("x",)],
        "g string",
    )
    got = [r[0] for r in df.select(bbox_wkt("g")).collect()]
    assert got[0] == (
        "POLYGON ((-73.9830000 40.7000000, -73.9830000 40.7123457, -73.9000000 40.7123457, "
        "-73.9000000 40.7000000, -73.9830000 40.7000000))"
    )
    assert got[1].startswith("POLYGON ((0.0000000 0.1000000")
    assert got[2] is None


def law_of_cosines(x1, y1, x2, y2):
    r = math.radians
    c = math.sin(r(y1)) * math.sin(r(y2)) + math.cos(r(y1)) * math.cos(r(y2)) * math.cos(r(x2 - x1))
    return math.acos(max(-1.0, min(1.0, c))) * 6378137.0


def test_great_circle_vectors(spark):
    cases = [
        (-73.983, 40.718, -73.971, 40.729, 1588.823),
        (-74.083, 40.618, -73.871, 40.829, 29522.765),
        (-75.083, 39.618, -73.871, 40.829, 169658.072),
        (-73.8782477932424, 40.58169379478867, -73.76670827781236, 40.639953274487794, 11441.579),
    ]
    df = spark.createDataFrame([c[:4] for c in cases], "x1 double, y1 double, x2 double, y2 double")
    got = [r[0] for r in df.select(great_circle_m(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))).collect()]
    for g, c in zip(got, cases):
        assert abs(g - c[4]) < 0.001
        assert abs(g - law_of_cosines(*c[:4])) < max(0.01, 1e-6 * g)


def test_great_circle_equal_and_antipodal_points(spark):
    df = spark.createDataFrame(
        [(-73.9, 40.7, -73.9, 40.7), (0.0, 0.0, 180.0, 0.0), (200.0, 10.0, 200.0, 10.0), (None, 1.0, 2.0, 3.0)],
        "x1 double, y1 double, x2 double, y2 double",
    )
    got = [r[0] for r in df.select(great_circle_m(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))).collect()]
    assert got[0] < 0.01 and got[2] < 0.01
    assert abs(got[1] - math.pi * 6378137.0) < 0.01
    assert got[3] is None
