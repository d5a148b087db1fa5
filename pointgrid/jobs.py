"""Runnable jobs over a folder of source tables.

Every job takes a Spark session and the folder holding the project's source
tables (``yellow_trips``, ``taxi_zones``, ``geo_requests`` as Parquet) and
returns a DataFrame. Jobs that store a table write a new complete version
under the shared folder (``spark.checkpoint.dir``) and return it read back;
tables other jobs depend on (point table, indexed table, zone and level
tables) are built once per input and reused while the input is unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointgrid.boxes import LARGE_BOX, MID_BOX, SHAPE_WITH_HOLE, SMALL_BOX
from pointgrid.operators.filters import box_filter, grid_filter, polygon_filter, resolve_geometry
from pointgrid.operators.layout import (
    answer_options,
    index_points,
    layout_plan,
    parquet_options,
    clustered,
    zorder_points,
)
from pointgrid.functions.grid import INDEX_LEVELS, finest_cell
from pointgrid.operators.limits import take_rows
from pointgrid.operators.outlines import outline_tiles
from pointgrid.plans import requests as rq
from pointgrid.plans import hotspots, sweeps, zones
from pointgrid.plans.cleaning import judged_trips
from pointgrid.plans.levels import grid_levels, level_rows
from pointgrid.plans.nearest import nearest_to_requests
from pointgrid.sources.readers import read_requests, read_trips, read_zones, table_path
from pointgrid.sources.schemas import TRIPS_SCHEMA
from pointgrid.sources.store import TableStore, input_bytes, input_fingerprint, shared_dir, tables_root

# Rows of the reduced point table.
DEFAULT_SAMPLE_ROWS = 50_000_000
# Bumped whenever a stored table's layout or content rules change.
LAYOUT_VERSION = "4"

# Most files of a feed that one batch of a stream job takes; a failure repeats no more than that.
FILES_PER_BATCH = 1000

TRIPS, ZONES, REQUESTS = "yellow_trips", "taxi_zones", "geo_requests"


class Project:
    """The project's tables for one folder of source tables."""

    def __init__(self, spark: SparkSession, src_dir: str):
        self.spark = spark
        self.src_dir = src_dir.rstrip("/")
        self.store = TableStore(spark, tables_root(spark))
        self._fp: dict[str, str] = {}

    # sources -------------------------------------------------------------
    def path(self, name: str) -> str:
        return table_path(self.src_dir, name)

    def fingerprint(self, name: str) -> str:
        if name not in self._fp:
            self._fp[name] = input_fingerprint(self.spark, self.path(name)) + LAYOUT_VERSION
        return self._fp[name]

    def trips_raw(self) -> DataFrame:
        return read_trips(self.spark, self.path(TRIPS))

    def loaded_trips(self) -> DataFrame:
        """The trips as ``load_trips`` stored them, or the raw feed where it hasn't run."""
        path = self.store.path("trips", self.fingerprint(TRIPS) + "l")
        return self.spark.read.parquet(path) if path else self.trips_raw()

    def zones_raw(self) -> DataFrame:
        return read_zones(self.spark, self.path(ZONES))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path(REQUESTS))

    def _layout(self, rows: int | None = None) -> tuple[int, int]:
        """Layout of a table of all trips, or of only so many of them."""
        total = input_bytes(self.spark, self.path(TRIPS))
        if rows is not None:
            total = int(total * min(1, rows / max(1, self.trips_raw().count())))
        return layout_plan(total, self.spark.sparkContext.defaultParallelism)

    # derived tables --------------------------------------------------------
    def build_point_table(self) -> str:
        files, block = self._layout()
        return self.store.write(
            zorder_points(self.loaded_trips(), files), "trips", self.fingerprint(TRIPS) + "z", parquet_options(block)
        )

    def point_table(self) -> DataFrame:
        path = self.store.path("trips", self.fingerprint(TRIPS) + "z") or self.build_point_table()
        return self.spark.read.parquet(path)

    def build_sample_table(self, rows: int) -> str:
        files, block = self._layout(rows)
        sample = zorder_points(take_rows(self.loaded_trips(), rows), files)
        return self.store.write(sample, "trips_sample", f"{self.fingerprint(TRIPS)}s{rows}", parquet_options(block))

    def sample_table(self, rows: int) -> DataFrame:
        path = self.store.path("trips_sample", f"{self.fingerprint(TRIPS)}s{rows}") or self.build_sample_table(rows)
        return self.spark.read.parquet(path)

    def build_clean_table(self) -> str:
        """Usable and rejected trips in one version of one table, so both are published together."""
        files, block = self._layout()
        judged = clustered(judged_trips(self.loaded_trips()), finest_cell("pickup_longitude", "pickup_latitude"), files)
        judged = judged.withColumn("rejected", F.col("reason").isNotNull())
        return self.store.write(judged, "trips_clean", self.fingerprint(TRIPS) + "k", parquet_options(block), ["rejected"])

    def clean_table(self, rejected: bool = False) -> DataFrame:
        """Every trip once: those with a usable pickup fix, or the quarantined ones with their ``reason``."""
        path = self.store.path("trips_clean", self.fingerprint(TRIPS) + "k") or self.build_clean_table()
        # Named, as a table without any rejected trip has no folder for them.
        table = self.spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in TRIPS_SCHEMA)}, reason string, rejected boolean").parquet(path)
        return table.where(F.col("rejected") == rejected).drop("rejected", *([] if rejected else ["reason"]))

    def build_index_table(self) -> str:
        files, block = self._layout()
        # Cells are added to the sorted trips, so that they needn't be shuffled.
        indexed = index_points(zorder_points(self.loaded_trips(), files))
        return self.store.write(indexed, "trips_indexed", self.fingerprint(TRIPS) + "i", parquet_options(block))

    def index_table(self) -> DataFrame:
        path = self.store.path("trips_indexed", self.fingerprint(TRIPS) + "i") or self.build_index_table()
        return self.spark.read.parquet(path)

    def build_zone_table(self) -> str:
        return self.store.write(zones.zone_table(self.zones_raw()).coalesce(1), "zones", self.fingerprint(ZONES))

    def zone_table(self) -> DataFrame:
        path = self.store.path("zones", self.fingerprint(ZONES)) or self.build_zone_table()
        return self.spark.read.parquet(path)

    def build_level_table(self) -> str:
        return self.store.write(grid_levels(self.spark).coalesce(1), "grid_levels", "levels" + LAYOUT_VERSION)

    def level_table(self) -> DataFrame:
        path = self.store.path("grid_levels", "levels" + LAYOUT_VERSION) or self.build_level_table()
        return self.spark.read.parquet(path)

    def levels(self):
        return level_rows(self.level_table())

    def rollup_table(self) -> DataFrame:
        """Trip counts of every cell at every level, partitioned by level and in order of the cells."""
        fp = self.fingerprint(TRIPS) + "c"
        path = self.store.path("cell_count_rollup", fp)
        if path is None:
            # From the trips themselves, as counts need no stored index.
            counts = sweeps.cell_count_rollup(index_points(self.loaded_trips(), levels=[INDEX_LEVELS - 1]))
            ordered = counts.repartitionByRange("level", "cell").sortWithinPartitions("level", "cell")
            path = self.store.write(ordered, "cell_count_rollup", fp, partition_by=["level"])
        return self.spark.read.parquet(path)

    def save(self, df: DataFrame, name: str, options: dict[str, str] | None = None) -> DataFrame:
        """Write a result table (a new version replaces the old) and read it back."""
        return self.spark.read.parquet(self.store.write(df, name, options=options))


# ---------------------------------------------------------------------------
# table builds


def load_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Copy the raw trip feed, unchanged, into the stored point table."""
    p = Project(spark, src_dir)
    return spark.read.parquet(p.store.write(p.trips_raw(), "trips", p.fingerprint(TRIPS) + "l"))


def zorder_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Rewrite the point table clustered in z-order of the pickup coordinates."""
    p = Project(spark, src_dir)
    return spark.read.parquet(p.build_point_table())


def sample_trips(spark: SparkSession, src_dir: str, n: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """The reduced point table: exactly min(n, rows) trips, laid out like the point table."""
    return spark.read.parquet(Project(spark, src_dir).build_sample_table(n))


def index_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Tag every trip with its pickup cell at all sixteen levels; store it clustered."""
    p = Project(spark, src_dir)
    return spark.read.parquet(p.build_index_table())


def clean_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every trip once, with a usable pickup fix; the others go to the quarantine with a reason."""
    p = Project(spark, src_dir)
    p.build_clean_table()
    return p.clean_table()


def quarantined_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """The trips that ``clean_trips`` rejects, each once, with the reason."""
    return Project(spark, src_dir).clean_table(rejected=True)


def cleaning_report(spark: SparkSession, src_dir: str) -> DataFrame:
    """rows_read, repeated, rejected and kept of the clean point table, in one row."""
    p = Project(spark, src_dir)
    read, kept, rejected = p.trips_raw().count(), p.clean_table().count(), p.clean_table(rejected=True).count()
    return spark.createDataFrame([(read, read - kept - rejected, rejected, kept)], "rows_read bigint, repeated bigint, rejected bigint, kept bigint")


def load_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Store the zone table from a published zone file (a CSV with quoted outlines)."""
    store = TableStore(spark, tables_root(spark))
    return spark.read.parquet(store.write(zones.zone_table(read_zones(spark, path)).coalesce(1), "zones_from_file"))


def build_zones(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store the zone file with each zone's bounding rectangle as WKT text."""
    p = Project(spark, src_dir)
    return spark.read.parquet(p.build_zone_table())


def build_grid_levels(spark: SparkSession, src_dir: str) -> DataFrame:
    """Store the 16-row level table (cell count, area, edge lengths per level)."""
    p = Project(spark, src_dir)
    return spark.read.parquet(p.build_level_table())


def build_all(spark: SparkSession, src_dir: str, sample_rows: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """Rebuild every table in dependency order; table_name, row_count per table.

    Each table is a new complete version, so a stopped run leaves the previous
    versions readable and a rerun simply finishes the work.
    """
    from pointgrid.sql.functions import register_filter_functions, register_geometry_functions

    p = Project(spark, src_dir)
    register_geometry_functions(spark)
    written = []
    written.append(("trips", p.store.write(p.trips_raw(), "trips", p.fingerprint(TRIPS) + "l")))
    written.append(("trips", p.build_point_table()))
    written.append(("trips_sample", p.build_sample_table(sample_rows)))
    written.append(("zones", p.build_zone_table()))
    written.append(("grid_levels", p.build_level_table()))
    written.append(("trips_indexed", p.build_index_table()))
    register_filter_functions(spark, p)
    final = {}
    for name, path in written:
        final[name] = path
    rows = [(name, spark.read.parquet(path).count()) for name, path in final.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


# ---------------------------------------------------------------------------
# single-geometry filters


def box_filter_job(spark: SparkSession, src_dir: str, geom: str = MID_BOX) -> DataFrame:
    """Strategy 1 on the point table; the result table replaces the previous one."""
    p = Project(spark, src_dir)
    return p.save(box_filter(p.point_table(), geom), "box_filter_result")


def box_filter_small(spark: SparkSession, src_dir: str) -> DataFrame:
    """Strategy 1 with the small benchmark box."""
    return box_filter_job(spark, src_dir, SMALL_BOX)


def box_filter_large(spark: SparkSession, src_dir: str) -> DataFrame:
    """Strategy 1 with the large benchmark box."""
    return box_filter_job(spark, src_dir, LARGE_BOX)


def box_filter_point(spark: SparkSession, src_dir: str) -> DataFrame:
    """Strategy 1 with POINT(0 0): the trips picked up at exactly (0, 0)."""
    return box_filter_job(spark, src_dir, "POINT(0 0)")


def sample_box_filter(spark: SparkSession, src_dir: str, geom: str = MID_BOX, n: int = DEFAULT_SAMPLE_ROWS) -> DataFrame:
    """The box filter on the stored sample of n trips."""
    return box_filter(Project(spark, src_dir).sample_table(n), geom)


def polygon_filter_job(spark: SparkSession, src_dir: str, geom: str = MID_BOX) -> DataFrame:
    """The trips picked up inside a polygon itself, not only in its bounding box."""
    p = Project(spark, src_dir)
    return p.save(polygon_filter(p.point_table(), geom), "polygon_filter_result")


def polygon_filter_with_hole(spark: SparkSession, src_dir: str) -> DataFrame:
    """The polygon filter on two overlapping polygons, one with a hole."""
    return polygon_filter_job(spark, src_dir, SHAPE_WITH_HOLE)


def grid_filter_job(spark: SparkSession, src_dir: str, geom: str = MID_BOX, exact: bool = False) -> DataFrame:
    """Strategy 2 on the indexed table; the result table replaces the previous one."""
    p = Project(spark, src_dir)
    out = grid_filter(p.index_table(), geom, p.levels(), exact=exact)
    return p.save(out, "grid_filter_exact_result" if exact else "grid_filter_result")


def grid_filter_small(spark: SparkSession, src_dir: str) -> DataFrame:
    """Strategy 2 with the small benchmark box."""
    return grid_filter_job(spark, src_dir, SMALL_BOX)


def grid_filter_large(spark: SparkSession, src_dir: str) -> DataFrame:
    """Strategy 2 with the large benchmark box."""
    return grid_filter_job(spark, src_dir, LARGE_BOX)


def grid_filter_exact_job(spark: SparkSession, src_dir: str, geom: str = MID_BOX) -> DataFrame:
    """Strategy 2 plus the exact box test: Strategy 1's rows found through the index."""
    return grid_filter_job(spark, src_dir, geom, exact=True)


def box_filter_limit(spark: SparkSession, src_dir: str, query_geom: str = MID_BOX, row_limit: int | None = 1000) -> DataFrame:
    """The box filter with a row limit given as a named SQL parameter."""
    from pointgrid.sql.functions import run_filter_trips

    p = Project(spark, src_dir)
    return run_filter_trips(spark, p, query_geom, row_limit)


def zone_box_filter(spark: SparkSession, src_dir: str, location_id: int | None = None) -> DataFrame:
    """The box filter on the rectangle of a zone chosen by location id (lowest objectid).

    Without a location id, the zone holding the most pickups by the feed's own
    zone ids is used.
    """
    p = Project(spark, src_dir)
    zt = p.zone_table()
    if location_id is None:
        top = p.trips_raw().where(F.col("pu_location_id").isNotNull()).groupBy("pu_location_id").count()
        row = top.orderBy(F.desc("count"), F.asc("pu_location_id")).first()
        location_id = int(row[0]) if row else 0
    z = zones.zones_by_location(zt).where(F.col("location_id") == F.lit(location_id)).first()
    geom = z["bbox"] if z else None
    return p.save(box_filter(p.point_table(), geom), "zone_box_filter_result")


# ---------------------------------------------------------------------------
# geometry tables


def zone_envelopes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Bounding box of every zone outline."""
    return zones.zone_envelopes(Project(spark, src_dir).zones_raw())


def zone_vertices(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every zone outline exploded into its coordinate pairs."""
    return zones.zone_vertices(Project(spark, src_dir).zones_raw())


def zone_diagonals(spark: SparkSession, src_dir: str) -> DataFrame:
    """Great-circle length of each zone's envelope diagonal with the zone's attributes."""
    return zones.zone_diagonals(Project(spark, src_dir).zones_raw())


def widest_zone(spark: SparkSession, src_dir: str, k: int = 1) -> DataFrame:
    """The k zones with the longest envelope diagonal."""
    return zones.widest_zones(Project(spark, src_dir).zones_raw(), k)


def zone_levels(spark: SparkSession, src_dir: str) -> DataFrame:
    """Grid level of every zone's envelope."""
    p = Project(spark, src_dir)
    return zones.zone_levels(p.zones_raw(), p.levels())


def request_envelopes(spark: SparkSession, src_dir: str) -> DataFrame:
    """Bounding box of every request's query text."""
    return rq.request_envelopes(Project(spark, src_dir).requests())


def best_level(spark: SparkSession, src_dir: str) -> DataFrame:
    """Diagonal and grid level of every request's envelope."""
    p = Project(spark, src_dir)
    return rq.request_levels(p.requests(), p.levels())


def cover_cells(spark: SparkSession, src_dir: str, level: int | None = None) -> DataFrame:
    """Cells covering every request's envelope at its level (or a given level)."""
    p = Project(spark, src_dir)
    return rq.request_cover_cells(p.requests(), level, p.levels())


def pick_zone(spark: SparkSession, src_dir: str) -> DataFrame:
    """Zone rectangle for every zone request."""
    p = Project(spark, src_dir)
    return rq.pick_zone(p.requests(), p.zone_table())


def pick_random_zone(spark: SparkSession, src_dir: str, seed: int = 0) -> DataFrame:
    """Seeded random zone rectangle for every random-zone request."""
    p = Project(spark, src_dir)
    return rq.pick_random_zone(p.requests(), p.zone_table(), seed)


def resolve_request_geometry(spark: SparkSession, src_dir: str, seed: int = 0) -> DataFrame:
    """The geometry text each request runs on."""
    p = Project(spark, src_dir)
    return rq.resolve_request_geometry(p.requests(), p.zone_table(), seed)


def trip_zones(spark: SparkSession, src_dir: str) -> DataFrame:
    """The zones whose outlines hold each trip's pickup and drop-off."""
    p = Project(spark, src_dir)
    return zones.trip_zones(p.trips_raw(), p.zones_raw())


def zone_flows(spark: SparkSession, src_dir: str) -> DataFrame:
    """Number and median duration of the trips between every two zones, by their outlines."""
    p = Project(spark, src_dir)
    return zones.zone_flows(p.trips_raw(), p.zones_raw())


def trip_geodesic_distance(spark: SparkSession, src_dir: str) -> DataFrame:
    """Great-circle distance between pickup and drop-off of every trip."""
    from pointgrid.functions.distance import great_circle_m

    t = Project(spark, src_dir).trips_raw()
    d = great_circle_m(F.col("pickup_longitude"), F.col("pickup_latitude"), F.col("dropoff_longitude"), F.col("dropoff_latitude"))
    return t.select("trip_id", "trip_distance", d.alias("direct_m"))


# ---------------------------------------------------------------------------
# sweeps and request answers


def zone_sweep(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every (zone, trip) pair with the pickup in the zone's rectangle."""
    p = Project(spark, src_dir)
    return sweeps.zone_sweep(p.point_table(), p.zone_table())


def zone_sweep_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Trips per zone rectangle, repeats and distinct trip ids."""
    p = Project(spark, src_dir)
    return sweeps.zone_sweep_counts(p.point_table(), p.zone_table())


def zone_cover_cells(spark: SparkSession, src_dir: str) -> DataFrame:
    """Every zone rectangle covered with cells at the zone's own level."""
    p = Project(spark, src_dir)
    return sweeps.zone_cover_cells(p.zone_table(), p.levels())


def zone_grid_sweep(spark: SparkSession, src_dir: str) -> DataFrame:
    """Strategy 2 for every zone at once: (zone, trip) pairs in the zone's cover."""
    p = Project(spark, src_dir)
    return sweeps.zone_grid_sweep(p.index_table(), p.zone_table(), p.levels())


def strategy_comparison(spark: SparkSession, src_dir: str) -> DataFrame:
    """Row counts of both strategies for every zone geometry."""
    p = Project(spark, src_dir)
    return sweeps.strategy_comparison(p.point_table(), p.index_table(), p.zone_table(), p.levels())


def request_match_counts(spark: SparkSession, src_dir: str) -> DataFrame:
    """Exact answer size of every logged request's box."""
    p = Project(spark, src_dir)
    return rq.request_match_counts(p.requests(), p.loaded_trips(), zone_table_df=p.zone_table())


def nearest_trips(spark: SparkSession, src_dir: str, k: int = 10) -> DataFrame:
    """The k trips picked up nearest to the centre of every request's box."""
    p = Project(spark, src_dir)
    return nearest_to_requests(rq.request_envelopes(p.requests()), p.point_table(), k)


def serve_requests(spark: SparkSession, src_dir: str, seed: int = 0) -> DataFrame:
    """Answer every logged request with its strategy and row limit; stored as a table."""
    p = Project(spark, src_dir)
    out = rq.serve_requests(p.requests(), p.point_table(), p.index_table(), p.zone_table(), seed, p.levels())
    return p.save(out, "served_requests", answer_options())


def cell_counts(spark: SparkSession, src_dir: str, level: int = 12) -> DataFrame:
    """Trips per pickup cell at one level."""
    return sweeps.cell_counts(Project(spark, src_dir).index_table(), level)


def pickup_hotspots(spark: SparkSession, src_dir: str, geom: str = MID_BOX) -> DataFrame:
    """Hot-spot score of every place and day with pickups around a geometry's box; a text without coordinates is an error."""
    box = resolve_geometry(spark, geom)
    if box.xmin is None:
        raise ValueError(f"no coordinates in {geom!r}")
    return hotspots.pickup_hotspots(Project(spark, src_dir).point_table(), box.xmin, box.ymin, box.xmax, box.ymax)


def box_count_bounds(spark: SparkSession, src_dir: str, geom: str = MID_BOX) -> DataFrame:
    """Lower and upper bound of a box's trip count from stored per-cell counts."""
    p = Project(spark, src_dir)
    return sweeps.box_count_bounds(p.rollup_table(), geom, p.levels())


def zone_count_grid_bounds(spark: SparkSession, src_dir: str) -> DataFrame:
    """Lower and upper bound of every zone rectangle's trip count from stored per-cell counts."""
    p = Project(spark, src_dir)
    return sweeps.zone_count_bounds(p.rollup_table(), p.zone_table(), p.levels())


def request_level_cost(spark: SparkSession, src_dir: str, seed: int = 0) -> DataFrame:
    """Cover size and candidate rows of every request at its chosen grid level."""
    p = Project(spark, src_dir)
    return rq.request_level_cost(p.requests(), p.rollup_table(), p.zone_table(), seed, p.levels())


def filter_trips_grid_sql(spark: SparkSession, src_dir: str, query_geom: str = MID_BOX) -> DataFrame:
    """Register the SQL functions and store the rows of ``filter_trips_grid(:query_geom)``."""
    from pointgrid.sql.functions import register_functions

    p = Project(spark, src_dir)
    register_functions(spark, p)
    return p.save(spark.sql("SELECT * FROM filter_trips_grid(:query_geom)", args={"query_geom": query_geom}), "filter_trips_grid_result")


def filter_trips_sql(spark: SparkSession, src_dir: str, query_geom: str = MID_BOX, row_limit: int = 10_000_000) -> DataFrame:
    """Register the SQL functions and run ``filter_trips(:query_geom) LIMIT :row_limit``."""
    from pointgrid.sql.functions import run_filter_trips

    return run_filter_trips(spark, Project(spark, src_dir), query_geom, row_limit)


# ---------------------------------------------------------------------------
# streams


def _stream_dirs(p: Project, name: str, feed: str, *shaping: object) -> tuple[str, str]:
    """Output and progress folders of a stream job.

    They are named after the feed's path and everything else that shapes the output, not after the feed's files, so a
    job goes on where it stopped when files arrive and another geometry or seed gets its own output.
    """
    identity = hashlib.sha1(repr((p.path(feed), *shaping)).encode()).hexdigest()[:16]
    base = f"{shared_dir(p.spark)}/pointgrid-streams/{name}-{identity}"
    return f"{base}/table", f"{base}/checkpoint"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_box_filter(spark: SparkSession, src_dir: str, geom: str = SMALL_BOX) -> DataFrame:
    """Stream the trip feed through the box filter; read the appended table."""
    from pointgrid.streaming import trips as st

    p = Project(spark, src_dir)
    sink, ckpt = _stream_dirs(p, "box_filter", TRIPS, geom)
    _finish(st.stream_box_filter(st.trip_stream(spark, p.path(TRIPS), FILES_PER_BATCH), geom, sink, ckpt))
    return spark.read.parquet(sink)


def stream_index_trips(spark: SparkSession, src_dir: str) -> DataFrame:
    """Index the streamed trips; read the appended indexed table."""
    from pointgrid.streaming import trips as st

    p = Project(spark, src_dir)
    sink, ckpt = _stream_dirs(p, "index_trips", TRIPS)
    _finish(st.stream_index_trips(st.trip_stream(spark, p.path(TRIPS), FILES_PER_BATCH), sink, ckpt))
    return spark.read.parquet(sink)


def stream_zone_sweep(spark: SparkSession, src_dir: str) -> DataFrame:
    """Match streamed trips against all zone rectangles; read the appended pairs."""
    from pointgrid.streaming import trips as st

    p = Project(spark, src_dir)
    sink, ckpt = _stream_dirs(p, "zone_sweep", TRIPS, p.fingerprint(ZONES))
    boxes = zones.with_bbox_bounds(p.zone_table().select("objectid", "bbox"), "bbox").drop("bbox")
    _finish(st.stream_zone_sweep(st.trip_stream(spark, p.path(TRIPS), FILES_PER_BATCH), boxes, sink, ckpt))
    return spark.read.parquet(sink)


def stream_cell_counts(spark: SparkSession, src_dir: str, level: int = 12) -> DataFrame:
    """Running per-cell trip counts over the streamed feed; read the current counts."""
    from pointgrid.streaming import trips as st

    p = Project(spark, src_dir)
    sink, ckpt = _stream_dirs(p, "cell_counts", TRIPS, level)
    _finish(st.stream_cell_counts(st.trip_stream(spark, p.path(TRIPS), FILES_PER_BATCH), level, sink, ckpt))
    return st.read_cell_counts(spark, sink)


def stream_zone_hourly_pickups(spark: SparkSession, src_dir: str) -> DataFrame:
    """Pickups per zone outline and hour over the streamed feed, re-sent trips counted once; read the current counts."""
    from pointgrid.streaming import trips as st

    p = Project(spark, src_dir)
    sink, ckpt = _stream_dirs(p, "zone_hours", TRIPS, p.fingerprint(ZONES))
    _finish(st.stream_zone_hours(st.trip_stream(spark, p.path(TRIPS), FILES_PER_BATCH), outline_tiles(p.zones_raw()), sink, ckpt))
    return st.read_zone_hours(spark, sink)


def stream_serve_requests(spark: SparkSession, src_dir: str, seed: int = 0) -> DataFrame:
    """Answer streamed requests against the stored trip and zone tables."""
    from pointgrid.streaming import trips as st

    p = Project(spark, src_dir)
    sink, ckpt = _stream_dirs(p, "serve_requests", REQUESTS, seed, p.fingerprint(ZONES), p.fingerprint(TRIPS))
    pt, it, zt, lv = p.point_table(), p.index_table(), p.zone_table(), p.levels()

    def answer(batch: DataFrame) -> DataFrame:
        return rq.serve_requests(batch, pt, it, zt, seed, lv)

    _finish(st.stream_serve_requests(st.request_stream(spark, p.path(REQUESTS), FILES_PER_BATCH), answer, sink, ckpt))
    return st.read_batches(spark, sink)


# ---------------------------------------------------------------------------
# measurements


def strategy_benchmark(spark: SparkSession, src_dir: str) -> DataFrame:
    """Time, rows returned and rows read of both strategies on the benchmark cases."""
    from pointgrid.plans.benchmark import strategy_benchmark as run

    return run(Project(spark, src_dir))


def tune_level_factor(spark: SparkSession, src_dir: str) -> DataFrame:
    """Cost of the grid strategy over the logged requests for several level factors."""
    from pointgrid.plans.benchmark import tune_level_factor as run

    return run(Project(spark, src_dir))
