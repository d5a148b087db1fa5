from planutil import plan_text
import pyarrow.parquet as pq
import pytest


from pointgrid import jobs
from pointgrid.boxes import LARGE_BOX, MID_BOX, SMALL_BOX
from pointgrid.functions.grid import FINEST, QUAD_LEVELS
from pointgrid.operators import filters
from pointgrid.operators.filters import box_filter, grid_filter, resolve_geometry, scan_ranges
from pointgrid.sources.schemas import TRIP_COLUMNS


@pytest.fixture(scope="module")
def project(spark, sf01):
    return jobs.Project(spark, sf01)


def rows(df):
    return sorted(tuple(r) for r in df.select(*TRIP_COLUMNS).collect())


def brute_box(trips, geom_bounds):
    x0, y0, x1, y1 = geom_bounds
    out = []
    for r in trips:
        lon, lat = r["pickup_longitude"], r["pickup_latitude"]
        if lon is not None and lat is not None and x0 <= lon <= x1 and y0 <= lat <= y1:
            out.append(tuple(r))
    return sorted(out)


@pytest.mark.parametrize("geom,bounds", [
    (SMALL_BOX, (-73.983, 40.718, -73.971, 40.729)),
    (MID_BOX, (-74.083, 40.618, -73.871, 40.829)),
    (LARGE_BOX, (-75.083, 39.618, -73.871, 40.829)),
    ("POINT(0 0)", (0.0, 0.0, 0.0, 0.0)),
])
def test_box_filter_matches_brute_force(project, geom, bounds):
    raw = project.trips_raw().collect()
    assert rows(box_filter(project.point_table(), geom)) == brute_box(raw, bounds)


def test_box_filter_without_envelope_is_empty(project):
    for g in (None, "", "NOT A GEOMETRY"):
        assert box_filter(project.point_table(), g).count() == 0


def test_box_bounds_reach_the_parquet_scan(project):
    plan = plan_text(box_filter(project.point_table(), SMALL_BOX))
    assert "GreaterThanOrEqual(pickup_longitude,-73.983)" in plan
    assert "LessThanOrEqual(pickup_latitude,40.729)" in plan


@pytest.mark.parametrize("geom", [SMALL_BOX, MID_BOX, LARGE_BOX])
def test_grid_filter_laws(project, geom):
    box = rows(box_filter(project.point_table(), geom))
    grid = rows(grid_filter(project.index_table(), geom, project.levels()))
    exact = rows(grid_filter(project.index_table(), geom, project.levels(), exact=True))
    assert exact == box
    remaining = list(grid)
    for r in box:
        remaining.remove(r)
    assert len(grid) >= len(box)


def test_grid_filter_cell_predicate_equals_join(project, monkeypatch):
    joined = rows(grid_filter(project.index_table(), MID_BOX, project.levels()))
    monkeypatch.setattr(filters, "MAX_BROADCAST_CELLS", 0)
    predicate = rows(grid_filter(project.index_table(), MID_BOX, project.levels()))
    assert joined == predicate


def test_grid_filter_plan_pushes_cell_ranges_and_broadcasts(project):
    plan = plan_text(grid_filter(project.index_table(), MID_BOX, project.levels()))
    assert "cell_15" in plan and "GreaterThanOrEqual(cell_15," in plan
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("geom", [SMALL_BOX, MID_BOX, LARGE_BOX,
                                  "POLYGON ((179.9 10, -179.9 10, -179.9 11, 179.9 11, 179.9 10))"])
def test_scan_ranges_hold_every_cover_cell(spark, geom):
    g = resolve_geometry(spark, geom)
    ranges = scan_ranges(g)
    assert len(ranges) <= 16
    s = 2 * (FINEST - g.quad)
    cells = filters.cover_frame(spark, g).collect()
    for r in cells[:: max(1, len(cells) // 5000)]:
        lo, hi = r["cell"] << s, ((r["cell"] + 1) << s) - 1
        assert any(a <= lo and hi <= b for a, b in ranges)
    assert g.quad == QUAD_LEVELS[g.level]


def test_clustered_table_skips_blocks_for_a_small_box(project, spark):
    path = project.store.path("trips", project.fingerprint("yellow_trips") + "z")
    files = [f for f in spark._jvm.java.io.File(path.replace("file:", "")).list() if f.endswith(".parquet")]
    read, total = 0, 0
    x0, y0, x1, y1 = -73.983, 40.718, -73.971, 40.729
    for f in files:
        meta = pq.ParquetFile(f"{path.replace('file:', '')}/{f}").metadata
        names = [meta.schema.column(i).name for i in range(meta.num_columns)]
        ix, iy = names.index("pickup_longitude"), names.index("pickup_latitude")
        for g in range(meta.num_row_groups):
            rg = meta.row_group(g)
            total += rg.num_rows
            sx, sy = rg.column(ix).statistics, rg.column(iy).statistics
            if sx is None or not sx.has_min_max or (sx.min <= x1 and sx.max >= x0 and sy.min <= y1 and sy.max >= y0):
                read += rg.num_rows
    assert total == project.trips_raw().count()
    assert read / total < 0.05
