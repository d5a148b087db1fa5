"""Declared schemas of the trip feed, the zone file and the request log."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRIPS_SCHEMA = StructType(
    [
        StructField("trip_id", LongType()),
        StructField("vendor_id", IntegerType()),
        StructField("pickup_datetime", TimestampType()),
        StructField("dropoff_datetime", TimestampType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("rate_code_id", IntegerType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("pu_location_id", LongType()),
        StructField("do_location_id", LongType()),
        StructField("payment_type", StringType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("ingested_at", TimestampType()),
    ]
)

TRIP_COLUMNS = tuple(f.name for f in TRIPS_SCHEMA.fields)

ZONES_SCHEMA = StructType(
    [
        StructField("objectid", LongType()),
        StructField("shape_leng", DoubleType()),
        StructField("the_geom", StringType()),
        StructField("shape_area", DoubleType()),
        StructField("zone", StringType()),
        StructField("location_id", LongType()),
        StructField("borough", StringType()),
    ]
)

REQUESTS_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("request_kind", StringType()),
        StructField("query_geom", StringType()),
        StructField("location_id", LongType()),
        StructField("row_limit", IntegerType()),
        StructField("strategy", StringType()),
    ]
)

# Column names of the stored zone table (the filters' test geometries).
ZONE_TABLE_COLUMNS = ("objectid", "zone", "location_id", "borough", "the_geom", "bbox")
