from planutil import plan_text
import pytest
from pyspark.sql import functions as F

from pointgrid import jobs
from pointgrid.boxes import MID_BOX
from pointgrid.sources.schemas import TRIP_COLUMNS
from pointgrid.sources.store import TableStore


def test_take_rows_is_an_exact_sub_multiset(spark, sf01):
    trips = jobs.Project(spark, sf01).trips_raw().repartition(5)
    part = jobs.take_rows(trips, 1000)
    assert part.count() == 1000
    full = {}
    for r in trips.collect():
        full[tuple(r)] = full.get(tuple(r), 0) + 1
    got = {}
    for r in part.collect():
        got[tuple(r)] = got.get(tuple(r), 0) + 1
    assert all(full[k] >= v for k, v in got.items())
    assert jobs.take_rows(trips, 10**9).count() == trips.count()


def test_sample_trips_sizes(spark, sf01):
    assert jobs.sample_trips(spark, sf01, n=1000).count() == 1000
    assert jobs.sample_trips(spark, sf01).count() == jobs.Project(spark, sf01).trips_raw().count()


def test_build_all_counts(spark, sf01):
    got = {r["table_name"]: r["row_count"] for r in jobs.build_all(spark, sf01).collect()}
    n = jobs.Project(spark, sf01).trips_raw().count()
    assert got == {"trips": n, "trips_sample": n, "zones": 265, "grid_levels": 16, "trips_indexed": n}


def test_store_ignores_unfinished_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "t")
    (tmp_path / "t" / "v99999999999999999999-broken").mkdir()
    assert store.read("t").count() == 3
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5


def test_random_zone_picks_are_repeatable_and_one_per_request(spark, sf01):
    a = jobs.pick_random_zone(spark, sf01, seed=1).orderBy("request_id").collect()
    b = jobs.pick_random_zone(spark, sf01, seed=1).orderBy("request_id").collect()
    assert a == b
    ids = [r["request_id"] for r in a]
    assert len(ids) == len(set(ids))
    assert all(r["objectid"] is not None for r in a)


def test_resolve_request_geometry(spark, sf01):
    p = jobs.Project(spark, sf01)
    res = jobs.resolve_request_geometry(spark, sf01).collect()
    assert len(res) == p.requests().count()
    assert {r["strategy"] for r in res} <= {"bbox", "grid", "grid_exact"}
    raw = {r["request_id"]: r for r in p.requests().collect()}
    for r in res:
        if raw[r["request_id"]]["request_kind"] in ("box", "geometry"):
            assert r["geom"] == raw[r["request_id"]]["query_geom"]


def test_serve_requests_laws(spark, sf01):
    served = jobs.serve_requests(spark, sf01)
    counts = {r["request_id"]: r["count"] for r in served.groupBy("request_id").count().collect()}
    match = {r["request_id"]: r["n_trips"] for r in jobs.request_match_counts(spark, sf01).collect()}
    p = jobs.Project(spark, sf01)
    reqs = {r["request_id"]: r for r in p.requests().collect()}
    for rid, r in reqs.items():
        strategy = (r["strategy"] or "").strip().lower()
        kind = r["request_kind"].strip().lower()
        if kind == "random_zone":
            continue
        full = match.get(rid, 0)
        lim = r["row_limit"] or 0
        if strategy in ("bbox", "grid_exact"):
            want = min(lim, full) if lim > 0 else full
            assert counts.get(rid, 0) == want, rid


def test_box_filter_limit_and_sql(spark, sf01):
    p = jobs.Project(spark, sf01)
    full = jobs.box_filter_job(spark, sf01).count()
    assert jobs.box_filter_limit(spark, sf01, MID_BOX, 1000).count() == min(1000, full)
    assert jobs.box_filter_limit(spark, sf01, "POINT(0 0)", 100).count() == min(
        100, jobs.box_filter_point(spark, sf01).count())
    assert jobs.box_filter_limit(spark, sf01, MID_BOX, 0).count() == full
    with pytest.raises(ValueError):
        jobs.box_filter_limit(spark, sf01, MID_BOX, -5)
    got = jobs.filter_trips_sql(spark, sf01)
    assert got.columns == list(TRIP_COLUMNS) and got.count() == full
    grid_sql = spark.sql("SELECT * FROM filter_trips_grid(:g)", args={"g": MID_BOX})
    assert sorted(map(tuple, grid_sql.collect())) == sorted(map(tuple, jobs.grid_filter_job(spark, sf01).collect()))
    env = spark.sql("SELECT envelope(:g) AS e, best_level(:g) AS l, test_geom(4) AS t", args={"g": MID_BOX}).first()
    assert env["e"]["xmin"] == -74.083 and env["l"] == 9
    zone4 = p.zone_table().where(F.col("location_id") == 4).orderBy("objectid").first()
    assert env["t"] == zone4["bbox"]
    plan = plan_text(spark.sql("SELECT * FROM filter_trips(:g)", args={"g": MID_BOX}))
    assert "GreaterThanOrEqual(pickup_longitude,-74.083)" in plan


def test_measurements(spark, data_dir):
    sf001 = f"{data_dir}/sf0.001"
    cases = jobs.strategy_benchmark(spark, sf001).collect()
    assert {(r["case"], r["strategy"]) for r in cases} >= {("zone_sweep", "box"), ("zone_sweep", "grid")}
    assert all(r["seconds"] > 0 and r["rows_read"] > 0 for r in cases)
    factors = jobs.tune_level_factor(spark, sf001).collect()
    assert sum(r["best"] for r in factors) == 1 and len({r["exact_rows"] for r in factors}) == 1
    assert all(r["grid_rows"] >= r["exact_rows"] > 0 for r in factors)


def test_the_index_build_shuffles_no_cells(spark, sf01, monkeypatch):
    written = []
    monkeypatch.setattr(jobs.TableStore, "write", lambda self, df, *rest: written.append(df) or "")
    jobs.Project(spark, sf01).build_index_table()
    above, below = plan_text(written[0].select("cell_3")).split("Exchange", 1)
    assert "cell_3" in above and "cell_3" not in below
