"""Batch and stream readers of the raw inputs, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointgrid.sources.schemas import REQUESTS_SCHEMA, TRIPS_SCHEMA, ZONES_SCHEMA


def table_path(src_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of source tables."""
    return f"{src_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema, optional: tuple[str, ...] = ()) -> DataFrame:
    """A Parquet table, or a CSV whose columns are found by name; an empty field is NULL, ``optional`` columns may be absent."""
    if not path.lower().endswith(".csv"):
        return spark.read.schema(schema).parquet(path)
    # Published files write their headers in their own way (LocationID, Shape_Leng): case and underscores don't count.
    raw = spark.read.csv(path, header=True, multiLine=True, escape='"')
    plain = lambda name: name.replace("_", "").lower()
    named = {plain(c): c for c in raw.columns}
    lacking = [f.name for f in schema.fields if plain(f.name) not in named and f.name not in optional]
    if lacking:
        raise ValueError(f"{path} has no columns {', '.join(lacking)}")
    value = lambda name: F.nullif(raw[f"`{named[plain(name)]}`"], F.lit("")) if plain(name) in named else F.lit(None)
    return raw.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The trip feed (Parquet, or CSV with a header)."""
    return _read(spark, path, TRIPS_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """The zone file: Parquet, or the published CSV with quoted multi-line WKT, with or without its two shape measures.

    Texts come back unchanged, but that line breaks within them read as plain ones if the file's own lines end in CR LF.
    """
    return _read(spark, path, ZONES_SCHEMA, optional=("shape_leng", "shape_area"))


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """The log of query geometries sent to the filters."""
    return _read(spark, path, REQUESTS_SCHEMA)
