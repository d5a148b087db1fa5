"""The benchmark query boxes: a few city blocks, a city area, and a region."""

SMALL_BOX = "POLYGON ((-73.983 40.718,-73.983 40.729,-73.971 40.729,-73.971 40.718,-73.983 40.718))"
MID_BOX = "POLYGON ((-74.083 40.618,-74.083 40.829,-73.871 40.829,-73.871 40.618,-74.083 40.618))"
LARGE_BOX = "POLYGON ((-75.083 39.618,-75.083 40.829,-73.871 40.829,-73.871 39.618,-75.083 39.618))"
BENCHMARK_BOXES = {"small": SMALL_BOX, "mid": MID_BOX, "large": LARGE_BOX}

# Two polygons that overlap, the first with a triangular hole.
SHAPE_WITH_HOLE = (
    "MULTIPOLYGON (((-74.1 40.6,-73.8 40.6,-73.95 40.85,-74.1 40.6),(-73.98 40.65,-73.92 40.65,-73.95 40.7,-73.98 40.65)),"
    "((-73.95 40.7,-73.75 40.7,-73.75 40.8,-73.95 40.7)))"
)
