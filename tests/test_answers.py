from pyspark.sql import functions as F

from pointgrid.operators.layout import answer_options
from pointgrid.sources.store import TableStore, input_bytes

BOX = "POLYGON ((-74.1 40.6,-74.1 40.8,-73.9 40.8,-73.9 40.6,-74.1 40.6))"


def _pairs(spark):
    """The same 500 requests, answered by each of 2,000 trips."""
    return spark.range(0, 2_000, 1, 1).select(
        F.explode(F.sequence(F.lit(1).cast("long"), F.lit(500).cast("long"))).alias("request_id"), F.col("id").alias("trip_id"))


def test_stored_answers_take_little_room_for_repeated_requests(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    plain = input_bytes(spark, store.write(_pairs(spark), "plain"))
    path = store.write(_pairs(spark), "answers", options=answer_options())
    assert input_bytes(spark, path) < plain / 5
    assert spark.read.parquet(path).distinct().count() == 1_000_000
