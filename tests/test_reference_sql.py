"""Each job against the plain-SQL statement of its result, run in DuckDB."""

import math
from collections import Counter

import duckdb
import pytest

from pointgrid import jobs
from pointgrid.operators import filters_sql, layout_sql
from pointgrid.plans import levels_sql, requests_sql, sweeps_sql, zones_sql

CASES = {
    "box_filter": (jobs.box_filter_job, filters_sql.BOX_FILTER_MID_SQL),
    "box_filter_point": (jobs.box_filter_point, filters_sql.BOX_FILTER_POINT_SQL),
    "grid_filter": (jobs.grid_filter_job, filters_sql.GRID_FILTER_MID_SQL),
    "grid_filter_large": (jobs.grid_filter_large, filters_sql.GRID_FILTER_LARGE_SQL),
    "grid_filter_exact": (jobs.grid_filter_exact_job, filters_sql.BOX_FILTER_MID_SQL),
    "zone_box_filter": (jobs.zone_box_filter, filters_sql.ZONE_BOX_FILTER_HOTTEST_SQL),
    "index_trips": (jobs.index_trips, layout_sql.INDEXED_TRIPS_SQL),
    "zorder_trips": (jobs.zorder_trips, layout_sql.POINT_TABLE_SQL),
    "build_zones": (jobs.build_zones, zones_sql.ZONE_TABLE_SQL),
    "build_grid_levels": (jobs.build_grid_levels, levels_sql.GRID_LEVELS_SQL),
    "zone_envelopes": (jobs.zone_envelopes, zones_sql.ZONE_ENVELOPES_SQL),
    "zone_vertices": (jobs.zone_vertices, zones_sql.ZONE_VERTICES_SQL),
    "zone_diagonals": (jobs.zone_diagonals, zones_sql.ZONE_DIAGONALS_SQL),
    "widest_zone": (jobs.widest_zone, zones_sql.WIDEST_ZONE_SQL),
    "zone_levels": (jobs.zone_levels, zones_sql.ZONE_LEVELS_SQL),
    "request_envelopes": (jobs.request_envelopes, requests_sql.REQUEST_ENVELOPES_SQL),
    "best_level": (jobs.best_level, requests_sql.BEST_LEVEL_SQL),
    "pick_zone": (jobs.pick_zone, requests_sql.PICK_ZONE_SQL),
    "request_match_counts": (jobs.request_match_counts, requests_sql.REQUEST_MATCH_COUNTS_SQL),
    "zone_sweep": (jobs.zone_sweep, sweeps_sql.ZONE_SWEEP_SQL),
    "zone_sweep_counts": (jobs.zone_sweep_counts, sweeps_sql.ZONE_SWEEP_COUNTS_SQL),
    "zone_grid_sweep": (jobs.zone_grid_sweep, sweeps_sql.ZONE_GRID_SWEEP_SQL),
    "strategy_comparison": (jobs.strategy_comparison, sweeps_sql.STRATEGY_COMPARISON_SQL),
    "cell_counts": (jobs.cell_counts, sweeps_sql.CELL_COUNTS_SQL),
    "box_count_bounds": (jobs.box_count_bounds, sweeps_sql.BOX_COUNT_BOUNDS_MID_SQL),
}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat()
    return v


def bag(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=["odd"])
def source(request, data_dir):
    d = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in ("yellow_trips", "taxi_zones", "geo_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    return d, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, source, name):
    src, con = source
    job, sql = CASES[name]
    df = job(spark, src)
    rel = con.sql(sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert bag(tuple(r) for r in df.collect()) == bag(rel.fetchall())
