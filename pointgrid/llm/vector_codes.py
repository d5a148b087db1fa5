"""Short codes for embedding vectors: each part of a vector becomes the number of the nearest entry of a codebook.

A vector is cut into equal parts, and every part position has a codebook of up to 64 entries, which a few rounds of
assigning and averaging fit to all vectors. All arithmetic is on integers, so a code doesn't depend on how the table is
partitioned. The nearest entry is found by slicing: along every dimension the entries are sorted, and a bitmask tells
which ones lie within reach of a vector's coordinate. The masks of all dimensions ANDed leave few entries to measure.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers per unit of a component.
SCALE = 256
PARTS = 16
#: Entries of a codebook: one bit of a mask each.
ENTRIES = 64
ROUNDS = 2


class Codebook:
    """The entries of one part position, and the slices that find the nearest one."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.coordinates = np.sort(entries, axis=0)
        bits = np.uint64(1) << np.argsort(entries, axis=0, kind="stable").astype(np.uint64)
        # For each dimension: the entries before each place of the sorted coordinates.
        self.before = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, axis=0)])

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's nearest entry (of equally near ones the first) and its squared distance."""
        guess = np.minimum(np.searchsorted(self.coordinates[:, 0], parts[:, 0]), len(self.entries) - 1)
        guess = np.argsort(self.entries[:, 0], kind="stable")[guess]
        # No entry that is nearer than the guess differs by more than this along any dimension.
        radius = np.ceil(np.sqrt(((parts - self.entries[guess]) ** 2).sum(axis=1))).astype(np.int64)
        within = np.full(len(parts), (1 << 64) - 1, np.uint64)
        for i in range(parts.shape[1]):
            first = np.searchsorted(self.coordinates[:, i], parts[:, i] - radius, "left")
            last = np.searchsorted(self.coordinates[:, i], parts[:, i] + radius, "right")
            within &= self.before[last, i] ^ self.before[first, i]
        rows, entries = np.nonzero(np.unpackbits(within.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        distances = ((parts[rows] - self.entries[entries]) ** 2).sum(axis=1)
        starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if len(rows) else rows
        least = np.minimum.reduceat(distances, starts) if len(rows) else distances
        best = np.flatnonzero(distances == least[rows])
        return entries[best[np.unique(rows[best], return_index=True)[1]]], least


def whole_numbers(vectors: pa.Array, width: int) -> np.ndarray:
    """floor(SCALE * component), one line per vector of `width` components.

    Components so large that squared distances could exceed 63 bits (in size about 524,000 for 64 components) are cut off there.
    """
    limit = (1 << 30) // int(np.ceil(np.sqrt(width)))
    values = np.asarray(vectors.flatten(), np.float64).reshape(-1, width)
    return np.clip(np.floor(values * SCALE), -limit, limit).astype(np.int64)


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector isn't null and holds neither null nor infinite components nor NaN."""
    # NaN is greater than every number.
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))


def first_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> list[Codebook]:
    """Codebooks made from the parts of the ENTRIES usable vectors with the least keys; none for an empty table."""
    first = vectors.orderBy(key, vector).select(F.size(vector)).first()
    if first is None:
        return []
    if first[0] % PARTS:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {PARTS} equal parts")
    rows = vectors.where(F.size(vector) == first[0]).select(key, vector).orderBy(key, vector).limit(ENTRIES).toArrow()
    numbers = whole_numbers(rows.column(vector).combine_chunks(), first[0])
    return [Codebook(np.ascontiguousarray(x)) for x in np.split(numbers, PARTS, axis=1)]


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> list[Codebook]:
    """Codebooks fitted to all usable vectors.

    In each round every part goes to its nearest entry, and an entry becomes the rounded-down mean of its parts; an
    entry without parts stays. A task passes on one sum per entry, however many vectors it reads.
    """
    books = first_codebooks(vectors, key, vector)
    for _ in range(ROUNDS if books else 0):
        books = averaged(vectors, vector, books)
    return books


def averaged(vectors: DataFrame, vector: str, books: list[Codebook]) -> list[Codebook]:
    """The codebooks after one round of assigning and averaging."""
    size, width = books[0].entries.shape

    def run(batches):
        sums, counts = np.zeros((PARTS, size, width), np.int64), np.zeros((PARTS, size), np.int64)
        for batch in batches:
            for i, (book, parts) in enumerate(zip(books, np.split(whole_numbers(batch.column(0), PARTS * width), PARTS, axis=1))):
                entries = book.nearest(parts)[0]
                counts[i] += np.bincount(entries, minlength=size)
                np.add.at(sums[i], entries, parts)
        used = counts.ravel() > 0
        columns = [np.flatnonzero(used), counts.ravel()[used], *sums.reshape(-1, width)[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c, np.int64)) for c in columns], names=names)

    names = ["entry", "n", *[f"sum_{i}" for i in range(width)]]
    summed = vectors.where(F.size(vector) == PARTS * width).select(vector).mapInArrow(run, ", ".join(f"{c} long" for c in names)).groupBy("entry").agg(*[F.sum(c).alias(c) for c in names[1:]])
    entries = np.stack([book.entries for book in books]).reshape(-1, width)
    for row in summed.collect():  # one row per entry
        entries[row["entry"]] = [row[c] // row["n"] for c in names[2:]]
    return [Codebook(x) for x in entries.reshape(PARTS, size, width)]


def encode_vectors(vectors: DataFrame, books: list[Codebook], vector: str = "embedding") -> DataFrame:
    """All columns of the usable rows, with `code` (the entries' numbers, two hex digits each) and `error` (squared distance).

    Vectors of another length than the codebooks were fitted to have no code and are left out.
    """

    @F.arrow_udf("struct<code: string, error: long>")
    def encoded(column: pa.Array) -> pa.Array:
        found = [book.nearest(x) for book, x in zip(books, np.split(whole_numbers(column, width), PARTS, axis=1))]
        codes, errors = np.stack([x[0] for x in found], axis=1).astype(np.uint8), reduce(np.add, [x[1] for x in found])
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], names=["code", "error"])

    names = [f"`{c}`" for c in vectors.columns if c not in ("code", "error")]
    if not books:
        return vectors.select(*names, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).where(F.lit(False))
    width = PARTS * books[0].entries.shape[1]
    return vectors.where(F.size(vector) == width).select(*names, encoded(vector).alias("__encoded")).select(*names, "__encoded.code", "__encoded.error")


def with_label_errors(coded: DataFrame, label: str = "label") -> DataFrame:
    """Adds label_error: the errors of all rows with the same label summed, those without one together."""
    sums = coded.groupBy(F.col(label).alias("__label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col(label).eqNullSafe(F.col("__label"))).drop("__label")


def entry_list(books: list[Codebook]) -> str:
    """All components of all entries in order, with commas between them."""
    return ",".join(str(x) for book in books for x in book.entries.ravel().tolist())
