"""Z-order layout and grid indexing of the point table.

Clustering sorts rows along the z-curve of the finest grid cell, which is the
Morton interleave of longitude and latitude. Rows close in both coordinates
then share files and row groups, and Parquet's per-block min/max statistics
on the coordinates (and on the cell column of the indexed table) let a box or
cell-range filter skip most blocks.

Range partitioning is on (cell, row hash): one hot coordinate (a taxi stand,
or the (0, 0) fixes) can hold a large share of all rows, and the hash lets
Spark split such a key across several output files instead of one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.functions.grid import INDEX_LEVELS, cell_at_level, finest_cell

# Largest row group written; blocks are the unit that statistics can skip.
MAX_BLOCK_BYTES = 128 * 1024 * 1024
# Smallest row group written.
MIN_BLOCK_BYTES = 16 * 1024
# A clustered table is cut into at least this many blocks, so skipping has grain.
MIN_BLOCKS = 256
# Target size of one output file. One task sorts the rows of a file, which take several times as much memory.
TARGET_FILE_BYTES = 64 * 1024 * 1024


def cell_columns(lon: str = "pickup_longitude", lat: str = "pickup_latitude") -> dict[str, Column]:
    """cell_0 .. cell_15 of a point: the cell ids of its sixteen index levels."""
    finest = finest_cell(lon, lat)
    return {f"cell_{k}": cell_at_level(finest, k) for k in range(INDEX_LEVELS)}


def index_points(
    df: DataFrame,
    lon: str = "pickup_longitude",
    lat: str = "pickup_latitude",
    levels: range | list[int] = range(INDEX_LEVELS),
) -> DataFrame:
    """All input columns plus ``cell_k`` for each requested level, in one projection.

    The finest cell is computed once; coarser levels are bit shifts of it.
    NULL or out-of-range coordinates give NULL cells.
    """
    finest = finest_cell(lon, lat)
    tmp = "__finest_cell"
    out = df.withColumn(tmp, finest)
    return out.select(
        *[F.col(c) for c in df.columns],
        *[cell_at_level(F.col(tmp), k).alias(f"cell_{k}") for k in levels],
    )


def layout_plan(total_bytes: int, parallelism: int) -> tuple[int, int]:
    """(number of files, row-group bytes) for a clustered table of ``total_bytes``."""
    files = max(parallelism, math.ceil(total_bytes / TARGET_FILE_BYTES))
    block = min(MAX_BLOCK_BYTES, max(MIN_BLOCK_BYTES, total_bytes // MIN_BLOCKS))
    return files, int(block)


def clustered(df: DataFrame, key: Column, files: int) -> DataFrame:
    """Rows range-partitioned into ``files`` parts and sorted by ``key`` within each.

    Rows whose key is NULL (no valid point) sort first and land anywhere.
    """
    k, salt = "__cluster_key", "__cluster_salt"
    cols = df.columns
    return (
        df.withColumn(k, key)
        .withColumn(salt, F.xxhash64(*[F.col(c) for c in cols]))
        .repartitionByRange(files, F.col(k).asc_nulls_first(), F.col(salt))
        .sortWithinPartitions(F.col(k).asc_nulls_first(), F.col(salt))
        .drop(k, salt)
    )


def zorder_points(
    df: DataFrame, files: int, lon: str = "pickup_longitude", lat: str = "pickup_latitude"
) -> DataFrame:
    """The point table clustered in z-order of (lat, lon); all columns unchanged."""
    return clustered(df, finest_cell(lon, lat), files)


def parquet_options(block_bytes: int) -> dict[str, str]:
    """Writer options for a clustered table: row-group size and page statistics."""
    return {
        "parquet.block.size": str(block_bytes),
        "parquet.page.size": str(max(8 * 1024, min(1024 * 1024, block_bytes // 8))),
        "compression": "zstd",
    }


def answer_options() -> dict[str, str]:
    """Writer options for pairs of request and trip in the order of the trips.

    Trips that lie together answer almost the same requests, so the same long lists of ids follow each other. Plain
    values in long pages let the compression find them.
    """
    return {
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
        "parquet.page.size": str(16 * 1024 * 1024),
        "parquet.page.row.count.limit": str(100_000_000),
    }
