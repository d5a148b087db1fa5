"""How text filters act on each other: what each one removes, in every order in which they can be applied.

A filter that looks strict may remove little that another doesn't remove anyway, and the order of filters decides which
one gets the blame. Every document is reduced to one number, a bit for each filter that it fails; the few combinations
of bits are counted, and all orders are worked out from those counts.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text hashes that are sent to every task instead of being joined by a shuffle.
BROADCAST_HASHES = 1_000_000


def words(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, r"[ \x09-\x0D]+"), "")


#: What fails each filter, as an expression over the text; the last filter, E, is failed by texts that came before.
TEXT_FILTERS = {
    "A": lambda text: F.size(words(text)) < 50,
    "B": lambda text: F.size(F.array_distinct(words(text))) * 100 < F.size(words(text)) * 65,
    "C": lambda text: F.length(F.regexp_replace(text, "[^A-Z]+", "")) * 100 > F.length(text) * 5,
    "D": lambda text: text.rlike("[#$%&*|]"),
}
REPEATS = "E"


def repeated_texts(documents: DataFrame) -> DataFrame:
    """The rows (id, text, hash and more) whose exact text a row with a smaller id has too.

    Only texts whose hash occurs more than once are moved. They are looked up among the first ids of each text, so a
    text with a million copies takes a million lookups and not their square.
    """
    shared = documents.groupBy(F.col("hash").alias("shared")).agg(F.count("*").alias("n")).where("n > 1").select("shared").checkpoint()
    shared = F.broadcast(shared) if shared.count() <= BROADCAST_HASHES else shared
    # The hash is taken from the shared side; else Spark would look up all texts first and then drop the single ones.
    copies = documents.join(shared, documents["hash"] == shared["shared"]).drop("hash").withColumnRenamed("shared", "hash")
    # Grouped by the text alone: the join then deals both sides out anew, and Spark can split a text with many copies.
    first = copies.groupBy(F.col("text").alias("first_text")).agg(F.min("id").alias("first_id")).withColumn("first_hash", F.xxhash64("first_text"))
    earlier = (F.col("hash") == F.col("first_hash")) & (F.col("text") == F.col("first_text")) & (F.col("first_id") < F.col("id"))
    return copies.join(first, earlier, "left_semi")


def failed_filters(documents: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(id, part, failed, n): a bit for each failed filter, the first filter's lowest, and the number of such rows.

    A null text counts as empty and a null part as an empty string. Rows that repeat id, part and text are counted
    together; rows without an id never repeat an earlier text.
    """
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    bits = sum((F.coalesce(fails(F.col("text")), F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(TEXT_FILTERS.values())), F.lit(0))
    by_text = rows.select("id", "part", "hash", bits.alias("failed"), F.lit(1).alias("n"))
    by_copy = repeated_texts(rows).select("id", "part", "hash", F.lit(1 << len(TEXT_FILTERS)).alias("failed"), F.lit(0).alias("n"))
    found = by_text.union(by_copy).groupBy("id", "part", "hash").agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    return found.drop("hash")


def audit_orders(combinations: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters and step, from the counts of rows by part and failed filters.

    `combinations` has part, failed, n, good and toxic (rows among those n that are known to be so). What a step does
    depends only on its filter and on the set of filters before it, so that is counted first.
    """
    places = [(1 << i, before) for i in range(len(filters)) for before in range(1 << len(filters)) if not before >> i & 1]
    orders = [
        ("".join(filters[i] for i in order), step + 1, 1 << i, sum(1 << j for j in order[:step]))
        for order in permutations(range(len(filters)))
        for step, i in enumerate(order)
    ]
    place = F.explode(F.array(*[F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in places]))
    failed, own, before = F.col("failed"), F.col("place.own"), F.col("place.before")
    fails, gone = failed.bitwiseAND(own) != 0, failed.bitwiseAND(before) != 0
    total = lambda count, rows: F.coalesce(F.sum(F.when(rows, count)), F.lit(0)).cast("long")
    n = F.col("n")
    counts = (
        combinations.select("*", place.alias("place"))
        .groupBy("part", own.alias("own"), before.alias("before"))
        .agg(
            total(n, ~fails & ~gone).alias("kept"),
            total(n, fails & ~gone).alias("removed"),
            total(n, fails & gone).alias("redundant"),
            total(n, failed == own).alias("unique_fails"),
            total(F.col("good"), fails & ~gone).alias("good_lost"),
            total(F.col("toxic"), fails & ~gone).alias("toxic_lost"),
            # Of the filters that a row fails, each comes first in an equal share of the orders.
            total((n * (len(orders) // len(filters)) / F.bit_count("failed")).cast("long"), fails).alias("shapley"),
        )
    )
    steps = combinations.sparkSession.createDataFrame(orders, "filter_order string, step int, own int, before int")
    return counts.join(F.broadcast(steps), ["own", "before"]).select("part", "filter_order", "step", *counts.columns[3:])


def audit_filters(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """What TEXT_FILTERS and the removal of repeated texts do to each part of the documents, in every order.

    Per part, filter_order and step: kept (rows left after the step), removed (by it), redundant (fail its filter but
    were gone), unique_fails (fail only this filter), good_lost and toxic_lost (removed rows that `labels` calls quality 1
    or toxic 1) and shapley (what the filter removes, summed over all orders). Parts without rows don't occur, so an
    empty table gives no rows. Rows that repeat an id are counted each.
    """
    marks = labels.groupBy(F.col(key).alias("id")).agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    counted = failed_filters(documents, key, text, part).join(marks, "id", "left")
    combinations = counted.groupBy("part", "failed").agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])
    return audit_orders(combinations, "".join(TEXT_FILTERS) + REPEATS)
