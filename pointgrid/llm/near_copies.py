"""Near-copies of texts: consistent weighted sampling over TF-IDF weighted word shingles, banded and verified.

Texts are compared as bags of five-word shingles. A shingle weighs its number of occurrences times an inverse
document frequency. Improved consistent weighted sampling draws samples of which two texts share as large a part as
their weighted Jaccard similarity; texts that agree on a whole band of samples are compared exactly. Texts are known
by a digest, so a text that occurs in a million rows is compared once and no step depends on usable row ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pointgrid.llm import texts

SHINGLE_WORDS = 5
#: Least weighted Jaccard similarity of near-copies.
SIMILARITY = 0.8
#: Bands and samples a band. Ten bands of four find 99.5 % of the pairs at similarity 0.8, nearly all above.
BANDS = (10, 4)
#: Turns of comparisons within the bands' buckets; what they leave undecided is compared by rare shingles.
BAND_TURNS = 2
#: The part of two near-copies' total weight that they share at least, a little less for rounding.
SHARED_PART = SIMILARITY / (1 + SIMILARITY) * (1 - 1e-9)
#: Texts whose total weights differ by less than this factor are in one class when rare shingles are matched.
WEIGHT_STEP = 1.03
#: Two bits of each sample make a sketch. Texts whose sketches differ by this many standard deviations more than those of
#: near-copies at SIMILARITY do on average aren't compared; that leaves out about one such pair in 20,000.
SKETCH_DEVIATIONS = 4
#: Shingles in fewer than this share of the documents all have the greatest weight, so the table of frequent shingles
#: has at most (shingles of a mean text / COMMON_SHARE) entries however many documents there are.
COMMON_SHARE = 0.01
#: Distinct shingles of texts that a task gathers before it sums them up.
GATHERED = 1 << 20
#: Short rows (keys, buckets, links) in a partition of a stored table; a table in one partition needs no shuffles.
SMALL_ROWS = 500_000
#: Texts of this many bytes together are sent to every task instead of being joined by a shuffle.
BROADCAST_BYTES = 16 << 20
#: How strongly document frequency lowers a weight.
IDF_STRENGTH = 0.1

_ROW_BITS = np.uint64(20)
_HASH_BITS = np.uint64(44)
_HASH_MASK = np.uint64((1 << 44) - 1)


def shingles(chunk: texts.Chunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, shingle) pairs packed into one number each, in order, and how often each occurs.

    Words are runs of letters and digits in lower case. A text of fewer than `size` words, but not none, is one shingle.
    """
    data = texts.LOWER[chunk.data]
    words = texts.tokens(chunk, texts.PLAIN_WORDS)
    if not len(words.starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = texts.span_hashes(data, words.starts, words.ends)
    left = np.cumsum(np.bincount(words.rows, minlength=chunk.rows))[words.rows] - np.arange(len(hashes))
    total = np.bincount(words.rows, minlength=chunk.rows)[words.rows]
    mix = hashes.copy()
    for step in range(1, size):
        within = left[: len(hashes) - step] > step
        mix[: len(hashes) - step][within] += hashes[step:][within] * np.uint64(2 * step * 0x5851F42D4C957F2D + 1 & (1 << 64) - 1)
    begins = (left >= size) | (left == total)
    packed = (words.rows[begins].astype(np.uint64) << _HASH_BITS) | (texts.mixed(mix[begins]) >> _ROW_BITS)
    return np.unique(packed, return_counts=True)


class ShingleWeights:
    """Inverse document frequencies: a small sorted table of the shingles that many documents share."""

    def __init__(self, common: np.ndarray, shares: np.ndarray):
        order = np.argsort(common)
        self.common = common[order].astype(np.uint64)
        self.factors = self._factor(np.asarray(shares, float)[order])
        self.rare = float(self._factor(np.array([COMMON_SHARE]))[0])

    @staticmethod
    def _factor(share: np.ndarray) -> np.ndarray:
        return 1 - IDF_STRENGTH * np.log(np.clip(share, COMMON_SHARE, 1))

    def __call__(self, packed: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = counts * self.rare
        if len(self.common):
            ids = packed & _HASH_MASK
            at = np.minimum(np.searchsorted(self.common, ids), len(self.common) - 1)
            found = self.common[at] == ids
            weights[found] = counts[found] * self.factors[at[found]]
        return weights


def likely_common(documents: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """Shingles that may occur in COMMON_SHARE of the documents, none of those that do left out, and the number of documents.

    A task forgets shingles once they can't occur in a quarter of that share of the texts it has read, which bounds its
    memory whatever it reads. It passes on those in a quarter of the share; half the share must come together over all
    tasks. So there are at most (shingles of a mean text / half of COMMON_SHARE) of them.
    """
    least = COMMON_SHARE / 4

    def run(batches):
        known, counts, missed = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        parts, gathered, read, before = [], 0, 0, 0

        def merged():
            ids, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_counts=True)
            at = np.minimum(np.searchsorted(ids, known), max(len(ids) - 1, 0))
            again = ids[at] == known if len(ids) else np.zeros(len(known), bool)
            counts[again] += n[at[again]]
            n[at[again]] = 0
            late = int(least * before)
            new = (n > 0) & (n + late > least * read)
            stay = counts + missed > least * read
            order = np.argsort(np.append(known[stay], ids[new]))
            return [np.append(a[stay], b)[order] for a, b in ((known, ids[new]), (counts, n[new]), (missed, np.full(new.sum(), late)))]

        for batch in batches:
            for chunk in texts.chunks(batch.column(0)):
                parts.append(shingles(chunk)[0] & _HASH_MASK)
                read, gathered = read + chunk.rows, gathered + len(parts[-1])
                if gathered >= GATHERED:
                    known, counts, missed = merged()
                    parts, gathered, before = [], 0, read
        known, counts, missed = merged()
        yield pa.RecordBatch.from_arrays([pa.array(np.append(known.astype(np.int64), -1)), pa.array(np.append(counts, read))], names=["shingle", "n"])

    # Row -1 holds the number of documents.
    counted = documents.select(text).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint()
    documents_row = counted.where("shingle = -1").first()
    total = documents_row["n"] if documents_row else 0
    likely = counted.where((F.col("shingle") >= 0) & (F.col("n") >= COMMON_SHARE / 2 * total)).select("shingle").toArrow()
    return np.sort(likely["shingle"].to_numpy().astype(np.uint64)), total


def shingle_weights(documents: DataFrame, text: str = "text") -> ShingleWeights:
    """Counts in how many documents each frequent shingle occurs: exactly, over all documents, however they are partitioned."""
    likely, total = likely_common(documents, text)
    if not len(likely):
        return ShingleWeights(likely, np.zeros(0))

    def run(batches):
        counts = np.zeros(len(likely), np.int64)
        for batch in batches:
            for chunk in texts.chunks(batch.column(0)):
                ids = shingles(chunk)[0] & _HASH_MASK
                at = np.minimum(np.searchsorted(likely, ids), len(likely) - 1)
                counts += np.bincount(at[likely[at] == ids], minlength=len(likely))
        yield pa.RecordBatch.from_arrays([pa.array(likely[counts > 0].astype(np.int64)), pa.array(counts[counts > 0])], names=["shingle", "n"])

    counted = documents.select(text).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = counted.where(F.col("n") >= COMMON_SHARE * total).toArrow()
    return ShingleWeights(common["shingle"].to_numpy(), common["n"].to_numpy() / max(total, 1))


def samples(packed: np.ndarray, weights: np.ndarray, rows: int, count: int) -> np.ndarray:
    """Consistent weighted samples of each row's shingles, one line per row; rows without shingles get zeros.

    For every shingle and sample number, r and c (gamma distributed) and b (uniform) follow from a hash; the weight is
    rounded down to a step t of the grid r and b make, and the shingle with the least a = c / (exp(r (t - b)) exp(r)) wins.
    """
    out = np.zeros((rows, count), np.uint64)
    if not len(packed):
        return out
    row = (packed >> _HASH_BITS).astype(np.int64)
    heads = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    base, log_weight = (packed & _HASH_MASK) * np.uint64(0x9E3779B97F4A7C15), np.log(weights).astype(np.float32)
    unit = np.float32(2.0**-24)
    part = lambda x, shift: ((x >> np.uint64(shift)) & np.uint64(0xFFFFFF)).astype(np.float32) * unit + unit / 2
    for k in range(count):
        x = texts.mixed(base + np.uint64((k + 1) * 0xD1342543DE82EF95 & (1 << 64) - 1))
        y = x * np.uint64(0xDA942042E4DD58B5)
        r = -np.log(part(x, 40) * part(x, 16))
        b = (x & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2.0**-16)
        t = np.floor(log_weight / r + b)
        least = np.log(-np.log(part(y, 40) * part(y, 16))) - r * (t - b + 1)
        # The order of the floats, with a digest of (shingle, t) in the low half: one minimum finds both.
        bits = least.view(np.uint32)
        bits = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        digest = (y ^ (t.astype(np.int64).astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))) >> np.uint64(32)
        out[row[heads], k] = np.minimum.reduceat(bits << np.uint64(32) | digest, heads)
    return out


def band_hashes(weights: ShingleWeights, bands: int, size: int):
    """A Column function from text to one hash per band and a sketch of all samples; texts without words get empty lists."""

    @F.arrow_udf("struct<buckets: array<long>, sketch: array<long>>")
    def hashes(column: pa.Array) -> pa.Array:
        values, sketches, filled_rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for chunk in texts.chunks(column):
            packed, counts = shingles(chunk)
            drawn = samples(packed, weights(packed, counts), chunk.rows, bands * size) & np.uint64(0xFFFFFFFF)
            mix = np.arange(bands, dtype=np.uint64)[None, :] * np.uint64(0x632BE59BD9B4E019)
            for i in range(size):
                mix = texts.mixed(mix + drawn[:, i::size])
            filled = np.zeros(chunk.rows, bool)
            filled[(packed >> _HASH_BITS).astype(np.int64)] = True
            lanes = np.zeros((chunk.rows, sketch_words(bands * size), 32), np.uint64)
            lanes.reshape(chunk.rows, -1)[:, : bands * size] = drawn & np.uint64(3)
            values.append(mix[filled].ravel())
            sketches.append(np.bitwise_or.reduce(lanes << np.arange(0, 64, 2, dtype=np.uint64), axis=2)[filled].ravel())
            filled_rows.append(filled)
        filled = np.append(0, np.cumsum(np.concatenate(filled_rows)))
        lists = [
            pa.ListArray.from_arrays((filled * width).astype(np.int32), pa.array(np.concatenate(parts).astype(np.int64)))
            for width, parts in ((bands, values), (sketch_words(bands * size), sketches))
        ]
        return pa.StructArray.from_arrays(lists, names=["buckets", "sketch"])

    return hashes


def sketch_words(count: int) -> int:
    """Numbers of 64 bits that hold the sketch of so many samples."""
    return -(-count // 32)


def alike(left: str, right: str, count: int):
    """Whether two sketches of `count` samples differ in no more places than those of near-copies can be expected to."""
    differing = F.lit(0)
    for i in range(sketch_words(count)):
        bits = F.col(left)[i].bitwiseXOR(F.col(right)[i])
        differing += F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
    # A quarter of the differing samples agree in two bits by chance.
    chance = (1 - SIMILARITY) * 0.75
    return differing <= count * chance + SKETCH_DEVIATIONS * (count * chance * (1 - chance)) ** 0.5


def similarity(weights: ShingleWeights):
    """A Column function of two texts: their weighted Jaccard similarity."""

    @F.arrow_udf("double")
    def jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
        sizes = np.cumsum([len(a.as_buffer() or b"") + len(b.as_buffer() or b"") for a, b in zip(left.cast(pa.large_binary()), right.cast(pa.large_binary()))])
        out, first = np.zeros(len(left)), 0
        while first < len(left):
            last = max(first + 1, int(np.searchsorted(sizes, (sizes[first - 1] if first else 0) + texts.CHUNK_BYTES, "right")))
            sides = []
            for column in (left, right):
                packed, counts = shingles(next(texts.chunks(column.slice(first, last - first), 1 << 62)))
                sides.append((packed, weights(packed, counts)))
            (a, wa), (b, wb) = sides
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            per_row = lambda packed, w: np.bincount((packed >> _HASH_BITS).astype(np.int64), w, minlength=last - first)
            both = per_row(a[i], np.minimum(wa[i], wb[j]))
            out[first:last] = both / np.maximum(per_row(a, wa) + per_row(b, wb) - both, 1e-12)
            first = last
        return pa.array(out)

    return jaccard


def text_key(text: str):
    """128-bit digest of a text; null has none."""
    return F.unhex(F.md5(F.col(text).cast("binary")))


def compact(stored: DataFrame) -> DataFrame:
    """A stored table of short rows, in no more partitions than its rows need."""
    return stored.coalesce(1 + stored.count() // SMALL_ROWS)


def shared_buckets(texts_by_key: DataFrame, weights: ShingleWeights, bands: tuple[int, int]) -> DataFrame:
    """(bucket, key, root, size, sketch, mates) of the texts that agree with another text on a band.

    `mates` counts those other texts over all bands; root and size come from `texts_by_key`.
    """
    drawn = texts_by_key.select("key", "root", "size", band_hashes(weights, *bands)("text").alias("drawn"))
    members = drawn.select("key", "root", "size", F.explode("drawn.buckets").alias("bucket"), "drawn.sketch").dropDuplicates(["key", "bucket"]).checkpoint()
    buckets = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # A text has one row for each band at most, so this window stays small.
    return members.join(buckets, "bucket").withColumn("mates", F.sum("n").over(Window.partitionBy("key"))).drop("n")


def near_copy_roots(documents: DataFrame, text: str = "text") -> DataFrame:
    """(key, root) of the texts that are near-copies of a different text: the root is the least key of the connected group.

    Texts that agree on a band share a bucket. In two turns, one or two heads of each bucket are compared with the
    others, the most central texts first, which connects nearly all near-copies. A text that is already connected to a
    head needs no comparison with it. What is left are buckets of texts that share much but not enough, such as a long
    passage; `rare_links` tells their near-copies from the rest without comparing all with all.
    """
    weights = shingle_weights(documents, text)
    keyed = documents.select(text_key(text).alias("key"), F.col(text).alias("text")).where("key is not null")
    alone = keyed.select("key", "text", F.col("key").alias("root"), F.lit(1).cast("long").alias("size"))
    waiting = open_buckets(shared_buckets(alone, weights, BANDS))
    # The texts that share a bucket, each once.
    compared = keyed.join(waiting.select("key").distinct(), "key").groupBy("key").agg(F.first("text").alias("text")).checkpoint()
    text_bytes = compared.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    compared = compared.coalesce(max(documents.sparkSession.sparkContext.defaultParallelism, text_bytes // BROADCAST_BYTES))
    roots = waiting.select("key", "root").limit(0)
    for turn in range(BAND_TURNS):
        if waiting.isEmpty():
            return roots
        heads = compact(bucket_heads(waiting, turn + 1).checkpoint())
        pairs = waiting.join(heads, "bucket").where(F.col("root") != F.col("head_root")).where(alike("sketch", "head_sketch", BANDS[0] * BANDS[1]))
        found = near_pairs(pairs, compared, weights)
        waiting = waiting.join(heads.select("bucket", F.col("head").alias("key")), ["bucket", "key"], "left_anti")
        if not found.isEmpty():
            roots = components(roots.union(found).toDF("a", "b")).checkpoint()
            sizes = roots.groupBy("root").agg(F.count("*").alias("size"))
            waiting = waiting.drop("root", "size").join(roots.join(sizes, "root"), "key", "left")
            waiting = waiting.withColumns({"root": F.coalesce("root", "key"), "size": F.coalesce("size", F.lit(1))})
        waiting = open_buckets(waiting)
    return roots if waiting.isEmpty() else rare_links(compared.join(waiting.select("key").distinct(), "key"), roots, weights)


def near_pairs(pairs: DataFrame, compared: DataFrame, weights: ShingleWeights) -> DataFrame:
    """The (key, head) pairs whose texts are near-copies; a pair that comes more than once is compared once."""
    pairs = pairs.groupBy(F.least("key", "head"), F.greatest("key", "head")).agg(F.max(F.struct("head", "key")).alias("pair")).select("pair.*").checkpoint()
    head_texts = compared.join(pairs.select(F.col("head").alias("key")).distinct(), "key").toDF("head", "head_text")
    if (head_texts.agg(F.sum(F.octet_length("head_text"))).first()[0] or 0) <= BROADCAST_BYTES:
        # The other texts then needn't be sent to the heads, once for each pair.
        head_texts = F.broadcast(head_texts)
    near = similarity(weights)("text", "head_text") >= SIMILARITY
    return pairs.join(compared, "key").join(head_texts, "head").where(near).select("key", "head").checkpoint()


def bucket_heads(waiting: DataFrame, groups: int) -> DataFrame:
    """(bucket, head, head_root, head_sketch): up to `groups` texts of each bucket, from different connected groups, small ones first."""
    slot = F.pmod(F.xxhash64("root"), F.lit(groups)).alias("slot")
    heads = waiting.groupBy("bucket", slot).agg(F.max(F.struct(-F.col("size"), "mates", "key", "root", "sketch")).alias("head"))
    return heads.select("bucket", F.col("head.key").alias("head"), F.col("head.root").alias("head_root"), F.col("head.sketch").alias("head_sketch"))


def open_buckets(members: DataFrame) -> DataFrame:
    """The members of the buckets whose texts aren't all in one connected group yet."""
    members = compact(members.checkpoint())
    roots = members.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"))
    return compact(members.join(roots.where("least != most").select("bucket"), "bucket").checkpoint())


def weighted_shingles(weights: ShingleWeights):
    """A Column function from text to its total weight and its shingles with their weights."""

    @F.arrow_udf("struct<total: double, shingles: array<struct<shingle: long, weight: double>>>")
    def weighed(column: pa.Array) -> pa.Array:
        totals, sizes, ids, parts = [], [], [np.zeros(0, np.int64)], [np.zeros(0)]
        for chunk in texts.chunks(column):
            packed, counts = shingles(chunk)
            own, rows = weights(packed, counts), (packed >> _HASH_BITS).astype(np.int64)
            totals.append(np.bincount(rows, own, minlength=chunk.rows))
            sizes.append(np.bincount(rows, minlength=chunk.rows))
            ids.append((packed & _HASH_MASK).astype(np.int64))
            parts.append(own)
        entries = pa.StructArray.from_arrays([pa.array(np.concatenate(ids)), pa.array(np.concatenate(parts))], names=["shingle", "weight"])
        ends = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(np.concatenate([np.zeros(0), *totals])), pa.ListArray.from_arrays(ends, entries)], names=["total", "shingles"])

    return weighed


def rare_buckets(undecided: DataFrame, weights: ShingleWeights) -> tuple[DataFrame, DataFrame]:
    """(bucket, key, rest, total) rows of two kinds: any near-copies meet in a bucket, the lighter as `seeker`, the other as `target`.

    Shingles are ordered from the rarest among these texts to the most frequent. Near-copies of weights a and b share at
    least SIMILARITY / (1 + SIMILARITY) of a + b. So much must each text still weigh from the rarest shingle on that both
    have (`rest`): if they are equally heavy, that shingle lies in the rarest ninth of both. Texts with that much of their
    own never meet, however long the passage they share. A bucket is such a shingle and a class of weights for each side.
    """
    rows = undecided.select("key", weighted_shingles(weights)("text").alias("w")).select("key", "w.total", F.inline("w.shingles"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    on = Window.partitionBy("key").orderBy(F.desc("n"), F.desc("shingle")).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(spread, "shingle").withColumn("rest", F.sum("weight").over(on)).where(F.col("rest") >= SHARED_PART * (1 + SIMILARITY) * F.col("total"))
    level = lambda weight: F.floor(F.log(weight) / F.log(F.lit(WEIGHT_STEP)))
    # The heaviest text that this one can be a near-copy of if they share nothing before this shingle.
    heaviest = F.col("rest") / SHARED_PART - F.col("total")
    placed = placed.withColumns({"own": level(F.col("total")), "least": level(SIMILARITY * (1 - 1e-9) * F.col("total")), "most": level(heaviest)}).checkpoint()
    bucket = lambda light, heavy: F.xxhash64("shingle", light, heavy).alias("bucket")
    seekers = placed.where(heaviest >= F.col("total")).select("*", F.explode(F.sequence("own", "most")).alias("other"))
    targets = placed.where("most >= least").select("*", F.explode(F.sequence("least", F.least("own", "most"))).alias("other"))
    return seekers.select(bucket("own", "other"), "key", "rest", "total"), targets.select(bucket("other", "own"), "key", "rest", "total")


def in_turns(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Adds the turn in which each (bucket, key) row is first compared: of every connected group a few come in turn 0, then ever more."""
    rows = rows.join(roots, "key", "left").withColumn("root", F.coalesce("root", "key"))
    sizes = rows.groupBy("bucket", "root").agg(F.count("*").alias("n"))
    place = F.col("n") * F.pmod(F.xxhash64("bucket", "key"), F.lit(1 << 30)) / (1 << 30)
    return rows.join(sizes, ["bucket", "root"]).withColumn("turn", F.floor(F.log(1 + place) / F.log(F.lit(16)))).drop("n")


def rare_links(undecided: DataFrame, roots: DataFrame, weights: ShingleWeights) -> DataFrame:
    """`roots` with all near-copies among the undecided texts (key, text) connected.

    The texts of a bucket that belong to different connected groups are compared in turns, a few of each group first. So
    a text that is a near-copy of much of a large group joins it after a few comparisons, and needs no more with it.
    """
    undecided = undecided.checkpoint()
    seekers, targets = (in_turns(rows, roots).checkpoint() for rows in rare_buckets(undecided, weights))
    both = seekers.select("bucket", "root").union(targets.select("bucket", "root")).groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most"))
    several = both.where("least != most").select("bucket").checkpoint()
    seekers, targets = (compact(rows.drop("root").join(several, "bucket").checkpoint()) for rows in (seekers, targets))
    names = ["bucket", "head", "head_rest", "head_total", "head_turn", "head_root"]
    last = targets.select("turn").union(seekers.select("turn")).agg(F.max("turn")).first()[0]
    for turn in range(-1 if last is None else last + 1):
        seeking, sought = (
            rows.where(F.col("turn") <= turn).join(roots, "key", "left").select("bucket", "key", "rest", "total", "turn", F.coalesce("root", "key").alias("root"))
            for rows in (seekers, targets)
        )
        close = F.least("rest", "head_rest") >= SHARED_PART * (F.col("total") + F.col("head_total"))
        now = (F.greatest("turn", "head_turn") == turn) & (F.col("root") != F.col("head_root"))
        found = near_pairs(seeking.join(sought.toDF(*names), "bucket").where(now & close), undecided, weights)
        if not found.isEmpty():
            roots = components(roots.union(found).toDF("a", "b")).checkpoint()
    return roots


def stars(links: DataFrame, block: int) -> DataFrame:
    """Links (a, b) reduced within each task: every key of a block of links is linked to the least key it is connected with.

    A block ends at `block` links, which bounds a task's memory. Least keys are linked to themselves.
    """

    def run(batches):
        above, read = {}, 0

        def top(key):
            while above[key] != key:
                above[key] = key = above[above[key]]
            return key

        def reduced():
            return pa.RecordBatch.from_arrays([pa.array(list(above), pa.binary()), pa.array([top(k) for k in above], pa.binary())], names=["a", "b"])

        for batch in batches:
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                above.setdefault(a, a)
                above.setdefault(b, b)
                least, other = sorted((top(a), top(b)))
                above[other] = least
                read += 1
                if read % block == 0:
                    yield reduced()
                    above.clear()
        yield reduced()

    return links.select("a", "b").mapInArrow(run, "a binary, b binary")


def components(links: DataFrame, block: int = SMALL_ROWS) -> DataFrame:
    """Connected groups of stored (a, b) links as (key, root), the root being a group's least key, roots included.

    Every task first reduces its own links, which is all there is to do for up to `block` links. Beyond that, each turn
    hangs every node's greater neighbours, then its lesser ones, on its least neighbour, until nothing moves; paths
    shrink to stars in a number of turns that grows with the logarithm of their length.
    """
    if links.count() <= block:
        return stars(links.coalesce(1), block).toDF("key", "root")
    edges = stars(links, block).where("a != b").toDF("u", "v").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = hung.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.toDF("key", "root").union(edges.select("v", "v").distinct())
        state = now


def near_copy_groups(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: `key`, group_id (least key of its group), group_size and kept (true for that least key).

    Equal texts are copies of each other, also when they are empty; a null text is a copy of nothing. Rows that repeat
    a key within a group are all `kept` if the key is the least.
    """
    roots = near_copy_roots(documents, text)
    rows = documents.select(F.col(key), text_key(text).alias("key_of_text")).withColumnRenamed(key, "id")
    rows = rows.join(roots.withColumnRenamed("key", "key_of_text"), "key_of_text", "left")
    # A null text is a group of its own: its root is made from the row's key.
    root = F.coalesce("root", "key_of_text", F.concat(F.lit("null "), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"))
    rows = rows.select("id", root.alias("root"))
    groups = rows.groupBy("root").agg(F.min("id").alias("group_id"), F.count("*").alias("group_size"))
    return rows.join(groups, "root").select(F.col("id").alias(key), "group_id", "group_size", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def drop_near_copies(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near-copies, with its columns as they came; rows with a null text all stay.

    The document with the least key stays; of rows that repeat it with the same text, one.
    """
    roots = near_copy_roots(documents, text).toDF("__text_key", "__root")
    tagged = documents.withColumns({"__text_key": text_key(text), "__row_key": F.coalesce(F.col(key).cast("string"), F.lit(""))})
    rows = tagged.where("__text_key is not null").groupBy("__text_key", "__row_key", key).agg(F.count("*").alias("__n"))
    heads = (
        rows.join(roots, "__text_key", "left")
        .groupBy(F.coalesce("__root", "__text_key"))
        .agg(F.min(F.struct(F.col(key), "__text_key", "__row_key", "__n")).alias("head"))
        .select("head.__text_key", "head.__row_key", "head.__n")
    ).checkpoint()
    kept = tagged.join(heads, ["__text_key", "__row_key"]).select(*tagged.columns, "__n")
    if not heads.where("__n > 1").isEmpty():
        kept = kept.where("__n = 1").union(kept.where("__n > 1").dropDuplicates(["__text_key", "__row_key"]))
    return kept.select(*[f"`{c}`" for c in documents.columns]).union(documents.where(F.col(text).isNull()))
