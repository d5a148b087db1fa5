"""Versioned Parquet tables that are never seen half written.

Every write goes to a new version folder under the table's folder; Spark's
job commit puts ``_SUCCESS`` into it last. Readers take the newest version
that holds ``_SUCCESS``, so a run stopped at any point leaves the previous
complete version in place, and simply running again finishes the job. A
version may carry a fingerprint of its inputs, which lets a rebuild be
skipped when a complete version of the same inputs exists. Nothing here removes
old versions: a reader may still be using one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: no shared folder for tables")
    return d.rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Folder of this library's stored tables inside the shared folder."""
    return f"{shared_dir(spark)}/pointgrid-tables"


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Short hash of the names, sizes and times of the files under ``paths``."""
    import hashlib

    h = hashlib.sha1()
    for path in paths:
        fs, p = _fs(spark, path)
        it = fs.listFiles(p, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:16]


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


class TableStore:
    """Named, versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, name: str) -> list[str]:
        fs, p = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        done = []
        for n in sorted(v for v in names if v.startswith("v")):
            if fs.exists(self.spark._jvm.org.apache.hadoop.fs.Path(p, f"{n}/_SUCCESS")):
                done.append(n)
        return done

    def path(self, name: str, fingerprint: str | None = None) -> str | None:
        """Folder of the newest complete version (with that fingerprint, if given)."""
        versions = self._versions(name)
        if fingerprint is not None:
            versions = [v for v in versions if v.endswith(f"-{fingerprint}")]
        return f"{self.root}/{name}/{versions[-1]}" if versions else None

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no complete version under {self.root}")
        return self.spark.read.parquet(path)

    def write(
        self,
        df: DataFrame,
        name: str,
        fingerprint: str | None = None,
        options: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
    ) -> str:
        """Write ``df`` as a new version of ``name`` and return its folder."""
        tag = fingerprint or uuid.uuid4().hex[:16]
        path = f"{self.root}/{name}/v{time.time_ns():020d}-{tag}"
        w = df.write.mode("errorifexists")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path
