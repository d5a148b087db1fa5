"""Fixity audit of WARC replicas with Merkle trees.

Records are hashed, then ordered ranges of offsets, then ranges of ranges, up to one root for each archive. Two replicas
are compared from the roots down, and only below nodes that differ, so an audit moves a few hashes for each archive
and looks at records only where something is wrong.
"""

from __future__ import annotations

import struct
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

#: Every record is a gzip member of its own, as usual for .warc.gz files: these two bytes, this rest of the header, the data.
MAGIC = b"\x1f\x8b"
#: The header names a file, so that records can be told apart in the stored bytes and a large file is read by many tasks.
HEADER = "\x08\x08\0\0\0\0\0\x03record.warc\0"
#: A longer record goes on in further members. The last byte of a member, part of its length, is then always zero.
MEMBER_BYTES = 1 << 23
#: Reads local files without their checksum files, which would end the audit at the first damaged byte.
UNCHECKED = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
#: Bytes of a lowest range, and ranges under a node.
RANGE_BYTES, FAN_OUT = 1 << 14, 16


def pack_record(record: bytes) -> bytes:
    """A record as gzip members, without the last zero byte."""
    out = []
    for at in range(0, len(record), MEMBER_BYTES):
        part = record[at : at + MEMBER_BYTES]
        # Only a record's first member has a file name.
        head = b"\x08\0\0\0\0\0\0\x03" if at else HEADER.encode()
        out += [MAGIC, head, zlib.compress(part, wbits=-15), struct.pack("<II", zlib.crc32(part), len(part))]
    return b"".join(out)[:-1]


def _packed(record: Column) -> Column:
    def pack(records: pa.Array) -> pa.Array:
        return pa.array((pack_record(r) for r in records.to_pylist()), pa.binary())

    return F.arrow_udf(pack, "binary")(record)


def warc_records(pages: DataFrame, key: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """(archive, key, packed): each page as a WARC record that is compressed by itself, as `write_records` stores it.

    Every partition of the table becomes an archive. A null key, address or body is written as an empty one.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    digest = F.md5(F.concat_ws("\n", text(key), text(url)).cast("binary"))
    uuid = F.concat_ws("-", *[F.substring(digest, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    record = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(">\r\nWARC-Target-URI: "), text(url),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(text(body)), F.lit("\r\n\r\n"), text(body), F.lit("\r\n\r\n"),
    )
    return pages.select(F.spark_partition_id().alias("archive"), F.col(key).alias("key"), _packed(record.cast("binary")).alias("packed"))


def write_records(records: DataFrame, path: str) -> None:
    """Writes packed records as files in folders archive=N, in order of their keys; an empty table gives no files.

    A damaged byte spoils one record, not all that follow, and any gzip reader unpacks a whole file.
    """
    rows = records.sortWithinPartitions("archive", "key", "packed").select("archive", F.col("packed").cast("string").alias("value"))
    # The line end that the text writer puts after each record is the zero byte that the record still lacks.
    rows.write.partitionBy("archive").options(lineSep="\0", compression="none").text(path)


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", body: str = "html") -> None:
    """Writes pages as WARC files, one for each partition of the table."""
    write_records(warc_records(pages, key, url, body), path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """(archive, offset, size, sha256) of the records of WARC files that `write_warc` wrote.

    Offset and size are bytes of the stored file, and the hash is that of the stored data, so damage of any kind shows.
    Records are hashed where they are read, and only their hashes move on. A folder without archives gives no rows.
    """
    lines = spark.read.options(lineSep=HEADER, **UNCHECKED).text(path)
    if "archive" not in lines.columns:
        lines = lines.withColumn("archive", F.lit(None).cast("int"))
    data = F.col("value").cast("binary")
    # A line ends with the first two bytes of the next record.
    own = F.when(F.endswith(data, F.lit(MAGIC)), F.octet_length("value") - len(MAGIC)).otherwise(F.octet_length("value"))
    lines = lines.select(
        "archive", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"),
        F.octet_length("value").alias("length"), (own + len(MAGIC) + len(HEADER)).alias("size"), F.sha2(F.substring(data, F.lit(1), own), 256).alias("sha256"),
    )
    # Only lengths are summed in order, one archive's in a task.
    before = Window.partitionBy("archive").orderBy("block", "line").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("length") + len(HEADER)).over(before), F.lit(0)) - len(HEADER) - len(MAGIC)
    return lines.withColumn("offset", start).where("offset >= 0").select("archive", "offset", "size", "sha256")


def _digest(parts: Column) -> Column:
    """Hash of (place, hash) pairs in order of their places."""
    return F.sha2(F.array_join(F.transform(F.sort_array(parts), lambda p: F.concat_ws(":", p.place, p.hash)), ",").cast("binary"), 256)


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """Tables (archive, node, hash) from the lowest ranges up to one root for each archive.

    Node n of level k covers the offsets from n * RANGE_BYTES * FAN_OUT ** k on.
    """
    leaves = records.select("archive", F.floor(F.col("offset") / RANGE_BYTES).alias("node"), F.struct(F.col("offset").alias("place"), F.col("sha256").alias("hash")).alias("part"))
    levels = [leaves.groupBy("archive", "node").agg(_digest(F.collect_list("part")).alias("hash")).checkpoint()]
    while (levels[-1].agg(F.max("node")).first()[0] or 0) > 0:
        below = levels[-1].select("archive", F.floor(F.col("node") / FAN_OUT).alias("node"), F.struct(F.col("node").alias("place"), "hash").alias("part"))
        levels.append(below.groupBy("archive", "node").agg(_digest(F.collect_list("part")).alias("hash")).checkpoint())
    return levels


def _differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    left, right = left.withColumnRenamed("hash", "hash_left"), right.withColumnRenamed("hash", "hash_right")
    return left.join(right, keys, "full_outer").where(~F.col("hash_left").eqNullSafe(F.col("hash_right")))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """The records (archive, offset) in which two replicas differ: status altered, missing, extra or moved, and both hashes.

    Both tables have archive, offset and sha256, as `read_warc` gives them. `missing` is what only the primary has.
    `moved` records are whole but at another offset, as after a lost byte; theirs is the primary's offset. Equal replicas
    and two empty tables give no rows.
    """
    trees = merkle_levels(primary), merkle_levels(replica)
    height = max(map(len, trees))
    for tree in trees:
        # The smaller tree gets single nodes on top, so that both have a root at the same level.
        while len(tree) < height:
            part = F.array(F.struct(F.col("node").alias("place"), "hash"))
            tree.append(tree[-1].select("archive", F.lit(0).cast("long").alias("node"), _digest(part).alias("hash")))
    suspects = _differing(trees[0][-1], trees[1][-1], ["archive", "node"]).select("archive", "node")
    for level in range(height - 2, -1, -1):
        above = suspects.toDF("archive", "above")
        children = [t[level].withColumn("above", F.floor(F.col("node") / FAN_OUT)).join(above, ["archive", "above"], "left_semi").drop("above") for t in trees]
        suspects = _differing(*children, ["archive", "node"]).select("archive", "node").checkpoint()
    found = []
    for records in (primary, replica):
        rows = records.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(suspects, ["archive", "node"], "left_semi")
        found.append(rows.select("archive", "offset", F.col("sha256").alias("hash")))
    differing = _differing(*found, ["archive", "offset"]).checkpoint()
    same = Window.partitionBy("archive", "hash").orderBy("offset")
    sides = [differing.where(F.col(h).isNotNull()).select("archive", "offset", F.col(h).alias("hash")).withColumn("nth", F.row_number().over(same)) for h in ("hash_left", "hash_right")]
    rows = sides[0].join(sides[1].withColumnRenamed("offset", "replica_offset"), ["archive", "hash", "nth"], "full_outer")
    left, right = (F.when(F.col(c).isNotNull(), F.col("hash")) for c in ("offset", "replica_offset"))
    moved = F.col("offset").isNotNull() & F.col("replica_offset").isNotNull()
    rows = rows.select("archive", F.coalesce("offset", "replica_offset").alias("offset"), moved.alias("moved"), left.alias("left"), right.alias("right"))
    rows = rows.groupBy("archive", "offset", "moved").agg(F.max("left").alias("primary_sha256"), F.max("right").alias("replica_sha256"))
    status = F.when(F.col("moved"), "moved").when(F.col("replica_sha256").isNull(), "missing").when(F.col("primary_sha256").isNull(), "extra").otherwise("altered")
    return rows.select("archive", "offset", status.alias("status"), "primary_sha256", "replica_sha256")
