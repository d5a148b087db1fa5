"""Mixing sources to target weights by Poisson replication.

Every document is repeated a Poisson distributed number of times whose mean brings its source to its target share. The
draw inverts the distribution at a number made from a hash of the document, so a rerun gives the same mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointgrid.llm.sharding import with_places

#: Target weight of a source without one of its own: its share to this power (1 keeps the shares, 0 makes them equal).
TEMPERATURE = 0.7
#: Mean of one draw. A greater mean is the sum of several draws.
LARGEST_MEAN = 16.0
#: The rates of up to this many sources are sent to every task; beyond, they are joined by a shuffle.
BROADCAST_SOURCES = 100_000


def repetition_rates(documents: DataFrame, source: str = "source", text: str = "text", weights: dict[str, float] | None = None, size: float = 1.0) -> DataFrame:
    """(source, rate): mean number of copies of each source's documents.

    A document measures its text's UTF-8 bytes plus 1. The mixture is to measure `size` times the input, and each
    source its weight's share of that. Sources that `weights` leaves out get their own share of the input to the power
    TEMPERATURE as weight, a null source too.
    """
    measure = F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1).cast("long")
    totals = documents.groupBy(F.col(source).alias("source")).agg(F.sum(measure).alias("bytes")).checkpoint()
    total = totals.agg(F.sum("bytes")).first()[0] or 1
    weight = F.pow(F.col("bytes") / total, F.lit(TEMPERATURE))
    if weights:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
        weight = F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), weight)
    totals = totals.withColumn("weight", weight.cast("double"))
    sum_of_weights = totals.agg(F.sum("weight")).first()[0] or 1.0
    return totals.select("source", (F.col("weight") / sum_of_weights * total * size / F.col("bytes")).alias("rate"))


def poisson(uniform: Column, mean: Column) -> Column:
    """The Poisson distribution with this mean (up to LARGEST_MEAN) inverted at a uniform number."""
    # Numbers beyond this have no chance that a double could tell from 0.
    last = int(LARGEST_MEAN + 12 * math.sqrt(LARGEST_MEAN) + 20)
    start = F.struct(F.exp(-mean).alias("chance"), F.exp(-mean).alias("below"), F.lit(0).alias("n"))
    step = lambda s, k: F.when(uniform < s.below, s).otherwise(F.struct((s.chance * mean / k).alias("chance"), (s.below + s.chance * mean / k).alias("below"), k.alias("n")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(last)), start, step, lambda s: s.n)


def unit_hash(*columns: Column) -> Column:
    """A number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) * F.lit(2.0**-53)


def mix_sources(documents: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 0) -> DataFrame:
    """The mixture in random order: the input's columns, each document once for each copy (0 or more).

    The draw hashes the seed, the key, the text and the row's place in the stored table, so equal rows are drawn one by
    one and spread over the whole order. Null keys, texts and sources are values like any other. A source with weight 0
    leaves the mixture.
    """
    columns = [f"`{c}`" for c in documents.columns]
    documents, place = with_places(documents)
    rates = repetition_rates(documents, source, text, weights, size).select(F.col("source").alias("__source"), F.col("rate").alias("__rate")).checkpoint()
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    identity = F.xxhash64(F.lit(seed), F.col(key).cast("string"), F.col(text), *place)
    rows = documents.select(*columns, identity.alias("__id")).join(rates, F.col(source).eqNullSafe(F.col("__source")))
    draws = F.greatest(F.ceil(F.col("__rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rows = rows.select(*columns, "__id", draws.alias("__draws"), (F.col("__rate") / draws).alias("__mean"))
    copies = F.aggregate(F.sequence(F.lit(1), F.col("__draws")), F.lit(0), lambda n, i: n + poisson(unit_hash(F.col("__id"), i), F.col("__mean")))
    rows = rows.select(*columns, "__id", copies.alias("__copies")).where("__copies > 0")
    rows = rows.select(*columns, "__id", F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("__copy"))
    rows = rows.withColumn("__order", F.xxhash64("__id", "__copy"))
    # A hash deals the rows to tasks and orders them there: a random order over the whole table.
    return rows.repartition("__order").sortWithinPartitions("__order").select(*columns)
