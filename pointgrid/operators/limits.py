"""Exact per-group row limits without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within_groups(
    df: DataFrame, group: list[str], cap: str, order: list[str], max_cap: int | None = None
) -> DataFrame:
    """Rows of each group with a rank 0, 1, ... below the group's ``cap`` column.

    Exactly ``min(cap, group size)`` rows per group survive. A group may be very
    large (a box over a whole city), so it is never gathered in one place:

    1. rows are tagged with the partition that produced them and ranked within
       (group, partition), keeping at most ``cap`` per part: no part exceeds one
       input partition;
    2. the kept rows are checkpointed to the shared folder, so both following
       passes see the same rows;
    3. per-part counts (one row per group and partition) give each part its
       offset, and rank = offset + rank within the part.

    ``max_cap``, when given, is a literal bound of every cap; Spark then limits
    each group within each input partition before the window's shuffle, so at
    most ``max_cap`` rows per group and partition are moved.
    """
    pid = "__part"
    w = Window.partitionBy(*group, pid).orderBy(*order)
    local = (
        df.withColumn(pid, F.spark_partition_id())
        .withColumn("__rn", F.row_number().over(w))
        .where((F.col("__rn") <= F.col(cap)) if max_cap is None else (F.col("__rn") <= F.lit(int(max_cap))) & (F.col("__rn") <= F.col(cap)))
        .checkpoint(eager=True)
    )
    counts = local.groupBy(*group, pid).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))).drop("__n")
    return (
        local.join(offsets, [*group, pid], "inner")
        .withColumn("rank", F.col("__off") + F.col("__rn") - 1)
        .where(F.col("rank") < F.col(cap))
        .drop(pid, "__rn", "__off")
    )


def number_rows(df: DataFrame, order: list[str], name: str = "row_no") -> DataFrame:
    """All columns plus ``name`` = 1, 2, ... in ``order``, without a one-task window.

    Rows are range-partitioned on ``order`` and numbered within each range; the
    ranges are checkpointed so both following passes see the same split, and the
    per-range counts (one row per range) give each range its offset. Equal order
    values share a range, so a unique order gives a unique numbering.
    """
    spark = df.sparkSession
    parts = max(1, spark.sparkContext.defaultParallelism)
    pid, rn = "__part", "__rn"
    local = (
        df.repartitionByRange(parts, *order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(rn, F.row_number().over(Window.partitionBy(pid).orderBy(*order)))
        .checkpoint(eager=True)
    )
    counts = sorted((int(r[0]), int(r[1])) for r in local.groupBy(pid).count().collect())
    offsets, seen = [], 0
    for part, n in counts:
        offsets.append((part, seen))
        seen += n
    off = spark.createDataFrame(offsets, f"{pid} int, __off bigint")
    return local.join(F.broadcast(off), pid, "inner").select(
        *df.columns, (F.col("__off") + F.col(rn)).cast("int").alias(name)
    )


def take_rows(df: DataFrame, n: int) -> DataFrame:
    """Exactly min(n, rows) rows of ``df``, without sending them through one task.

    Rows are numbered within their input partition. Running totals of the
    partitions' counts tell which partition the last row comes from, and a literal
    filter keeps the rows up to there. The input must be a deterministic scan.
    """
    mid = F.monotonically_increasing_id()
    tagged = df.withColumn("__mid", mid).withColumn("__part", F.shiftright("__mid", 33))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("rows"))
    # One short row for each partition of the input.
    totals = counts.withColumn("upto", F.sum("rows").over(Window.orderBy("__part")))
    last = totals.where(F.col("upto") > n).agg(F.min(F.struct("__part", "rows", "upto")).alias("last")).first()["last"]
    if last is None:
        return df
    cut, rest = last["__part"], n - (last["upto"] - last["rows"])
    idx = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    keep = (F.col("__part") < F.lit(cut)) | ((F.col("__part") == F.lit(cut)) & (idx < F.lit(rest)))
    return tagged.where(keep).drop("__mid", "__part")
