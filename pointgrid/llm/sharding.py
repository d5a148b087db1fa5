"""Shuffling a table into shards with a two-pass external shuffle.

The first pass scatters rows by a seeded hash into buckets that fit into a task's memory. The second pass shuffles each
bucket (Fisher-Yates) and deals the shuffled order out to the shards. Every order of the rows is equally likely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text in a bucket, on average.
BUCKET_BYTES = 16 << 20
#: Buckets of which the offsets are sent to every task; beyond, they are joined by a shuffle.
BROADCAST_BUCKETS = 200_000


def with_places(documents: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The table and columns that tell equal rows apart, the same ones each time it is read.

    A row of a stored Parquet table has its file and its place in it. Of the file's path only what is the same when the
    table is written again counts: partition folders and part number. Any other table is stored first, as its rows may
    come in another order the next time.
    """
    path = F.regexp_extract("_metadata.file_path", r"([^/=]+=[^/]*/)*[^/]*$", 0)
    place = [F.regexp_replace(path, "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", ""), F.col("_metadata.row_index")]
    try:
        documents.select(*place)
        # Rows made from a stored table, such as copies of its rows, share their origin's place.
        if documents._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation":
            return documents, place
    except AnalysisException:
        pass
    return documents.withColumn("__row", F.monotonically_increasing_id()).checkpoint(), [F.col("__row")]


def shuffle_into_shards(documents: DataFrame, shards: int = 16, seed: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Adds shard (from 0) and slot (place in the shard, from 0, without gaps) to every row, in shuffled order.

    The shards' numbers of rows differ by one at most. The hash takes in the key, the whole text and the row's place
    in the stored table, so copies of a row spread like any other rows. Columns of the same names in the input are
    replaced.
    """
    columns = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    documents, place = with_places(documents)
    size = F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(64).cast("long")
    total, rows = documents.agg(F.sum(size), F.count("*")).first()
    buckets = max(1, -(-(total or 0) // BUCKET_BYTES))
    order = F.xxhash64(F.lit(seed), F.col(key).cast("string"), F.col(text), *place)
    bucket = F.pmod(order, F.lit(buckets)).cast("int")
    # Where each bucket begins in the whole order follows from the buckets' counts.
    counts = documents.groupBy(bucket.alias("__bucket")).count().checkpoint()
    tagged = documents.select(*[f"`{c}`" for c in columns], order.alias("__order"), bucket.alias("__bucket"))
    scattered = tagged.repartitionById(buckets, F.col("__bucket"))

    def shuffled(batches):
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        # A rerun may get the rows in another order, so they are brought into a fixed one before the seeded shuffle.
        fixed = np.argsort(table["__order"].to_numpy(), kind="stable")
        number = table["__bucket"][0].as_py()
        places = np.random.default_rng([seed, number]).permutation(len(fixed))
        for first in range(0, len(fixed), 1000):
            part = table.take(pa.array(fixed[places[first : first + 1000]]))
            part = part.drop_columns(["__order"]).append_column("__place", pa.array(np.arange(first, first + len(part))))
            yield from part.combine_chunks().to_batches()

    schema = tagged.drop("__order").schema.add("__place", "long")
    mixed = scattered.mapInArrow(shuffled, schema)
    offsets = bucket_offsets(counts)
    if buckets <= BROADCAST_BUCKETS:
        offsets = F.broadcast(offsets)
    # Shard s takes the places from floor(s * rows / shards) on.
    begin = lambda s: F.floor(s * F.lit(rows) / F.lit(shards))
    mixed = mixed.join(offsets, "__bucket").withColumn("__at", F.col("__start") + F.col("__place"))
    guess = F.least(F.floor(F.col("__at") * shards / F.lit(max(rows, 1))), F.lit(shards - 1))
    shard = F.when((guess < shards - 1) & (F.col("__at") >= begin(guess + 1)), guess + 1).otherwise(guess)
    mixed = mixed.withColumn("shard", shard.cast("int"))
    return mixed.select(*[f"`{c}`" for c in columns], "shard", (F.col("__at") - begin(F.col("shard"))).cast("long").alias("slot"))


def bucket_offsets(counts: DataFrame) -> DataFrame:
    """(__bucket, __start): rows in all buckets before each one.

    Buckets are summed in blocks of 4096, so that no task orders the counts of more than a block or of all blocks.
    """
    counts = counts.withColumn("__block", F.shiftright("__bucket", 12))
    before = Window.partitionBy("__block").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counts.groupBy("__block").agg(F.sum("count").alias("n"))
    over = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("__block", F.coalesce(F.sum("n").over(over), F.lit(0)).alias("base"))
    within = counts.select("__bucket", "__block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("inner"))
    return within.join(blocks, "__block").select("__bucket", (F.col("base") + F.col("inner")).alias("__start"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder for each shard; rows keep their order within a file, and `slot` gives it across files."""
    sharded.write.partitionBy("shard").parquet(path)
