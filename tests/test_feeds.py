"""Streams that grow and published files, on made-up rows."""

from pointgrid import jobs
from pointgrid.boxes import LARGE_BOX, SMALL_BOX
from pointgrid.operators.filters import box_filter
from pointgrid.sources.readers import read_trips, read_zones


def test_stream_goes_on_when_the_feed_grows(spark, data_dir, tmp_path):
    feed = f"{tmp_path}/yellow_trips.parquet"
    trips = spark.read.parquet(f"{data_dir}/sf0.001/yellow_trips.parquet")
    first, second = trips.randomSplit([0.5, 0.5], seed=1)
    first.coalesce(1).write.parquet(feed)
    jobs.stream_box_filter(spark, str(tmp_path), LARGE_BOX)
    second.coalesce(1).write.mode("append").parquet(feed)
    for box in (LARGE_BOX, SMALL_BOX):
        found = jobs.stream_box_filter(spark, str(tmp_path), box)
        wanted = box_filter(read_trips(spark, feed), box)
        assert found.count() == wanted.count() and found.exceptAll(wanted.select(found.columns)).isEmpty()


def test_served_requests_follow_the_trips(spark, data_dir, tmp_path):
    for name in ("yellow_trips", "taxi_zones", "geo_requests"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (table.limit(20) if name == "geo_requests" else table).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    before = jobs.stream_serve_requests(spark, str(tmp_path)).count()
    trips = spark.read.parquet(f"{data_dir}/sf0.001/yellow_trips.parquet")
    trips.coalesce(1).write.mode("append").parquet(f"{tmp_path}/yellow_trips.parquet")
    assert jobs.stream_serve_requests(spark, str(tmp_path)).count() > before > 0


def test_zone_file_as_published(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text('OBJECTID,Shape_Leng,the_geom,Shape_Area,zone,LocationID,borough\n1,0.5,"MULTIPOLYGON (((0 0,\n1 1)))",0.25,"A ""quoted"" zone",7,North\n')
    row = read_zones(spark, str(path)).first()
    assert (row.objectid, row.location_id, row.shape_leng, row.zone) == (1, 7, 0.5, 'A "quoted" zone')
    assert row.the_geom == "MULTIPOLYGON (((0 0,\n1 1)))"
