"""Short fingerprints of documents whose agreement tells how alike the documents are.

A document is a bag of words, each weighing as much as it occurs. Consistent weighted sampling draws samples from that
bag: for a given sample number, two documents draw the same one with a chance equal to their generalised Jaccard
similarity (the smaller weights of all words over the larger ones). So the share of equal samples estimates it, and
similar documents can be found and compared without their texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pointgrid.llm import texts
from pointgrid.llm.near_copies import shingles

#: Samples of a fingerprint. The estimate's standard error is at most 0.045.
SAMPLES = 128
#: Hex digits of a sample; different samples look equal once in 65,536 times.
DIGITS = 4
#: Consecutive words that make a term.
TERM_WORDS = 1

_TERM_BITS = np.uint64(44)
_COUNT_BITS = np.uint64(20)
#: A word weighs at most as much as so many occurrences.
_MOST = (1 << 20) - 1
_LEAST = -(1 << 63)


def uniform(bits: np.ndarray, shift: int) -> np.ndarray:
    """24 of the bits as a number between 0 and 1."""
    return ((bits >> np.uint64(shift) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


def draw(terms: np.ndarray, log_weights: np.ndarray, number: int) -> np.ndarray:
    """What sample `number` makes of each weighted term: its rank, and in the low 16 bits its identity.

    The term of least rank is a document's sample. All chance follows from a hash of term and number. r and c are gamma
    distributed, b is uniform. The weight is rounded down to a step of the grid that r and b make, so that slightly
    different weights mostly give the same step, and a term is chosen in proportion to its weight.
    """
    first = texts.mixed(terms + np.uint64((2 * number + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    second = first * np.uint64(0xD1342543DE82EF95)
    second ^= second >> np.uint64(31)
    r = -np.log(uniform(first, 40) * uniform(first, 16))
    b = (first & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2.0**-16)
    step = np.floor(log_weights / r + b)
    rank = np.log(-np.log(uniform(second, 40) * uniform(second, 16))) - r * (step - b + 1)
    identity = (second ^ step.astype(np.int64).astype(np.uint64) * np.uint64(0xA0761D6478BD642F)) >> np.uint64(48)
    # Ranks lie between -70 and 10.
    return ((rank + np.float32(80)).astype(np.float64) * 2.0**32).astype(np.uint64) << np.uint64(16) | identity


def fingerprint_samples(column: pa.Array) -> np.ndarray:
    """The samples of every text, one line each; texts without words (also null) have zeros."""
    out = np.zeros((len(column), SAMPLES), np.uint16)
    for chunk in texts.chunks(column):
        packed, counts = shingles(chunk, TERM_WORDS)
        if len(packed):
            rows = (packed >> _TERM_BITS).astype(np.int64)
            heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            # A word that is as frequent in several texts gets the same rank in each, so it is worked out once.
            keys, at = np.unique(packed << _COUNT_BITS | np.minimum(counts, _MOST).astype(np.uint64), return_inverse=True)
            terms, log_weights = keys >> _COUNT_BITS, np.log(keys & np.uint64(_MOST)).astype(np.float32)
            for k in range(SAMPLES):
                out[chunk.first_row + rows[heads], k] = np.minimum.reduceat(draw(terms, log_weights, k)[at], heads).astype(np.uint16)
    return out


def fingerprint_texts(samples: np.ndarray) -> list[str]:
    """Fingerprints as hex text, DIGITS for each sample."""
    return [line.tobytes().hex() for line in samples.astype(">u2")]


@F.arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Fingerprint of a text column. Null, empty and word-less texts all have the same one."""
    return pa.array(fingerprint_texts(fingerprint_samples(text)), pa.string())


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of the samples that two fingerprints have in common, 0 to 1."""
    samples = [F.regexp_extract_all(c, F.lit(f"[0-9a-f]{{{DIGITS}}}"), 0) for c in (left, right)]
    return F.size(F.filter(F.arrays_zip(samples[0].alias("l"), samples[1].alias("r")), lambda x: x["l"] == x["r"])) / SAMPLES


def with_next(documents: DataFrame, key: str, text: str) -> tuple[DataFrame, int]:
    """(id, text, ahead, range) rows for consecutive ranges of keys, and the number of ranges.

    The first row of each range also goes to the range before it, marked `ahead`; that of the first range goes to the
    last. So each task can see what follows its last row, and every text is moved once.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(_LEAST))
    parts = documents.select(key).rdd.getNumPartitions()
    cuts = documents.agg(F.min(place), F.percentile_approx(place, [i / parts for i in range(1, parts + 1)], 100 * parts + 10_000)).first()
    starts = np.unique([cuts[0], *cuts[1][:-1]]) if cuts[0] is not None else np.array([_LEAST])

    @F.arrow_udf("array<struct<range: int, ahead: boolean>>")
    def ranges(places: pa.Array) -> pa.Array:
        places = np.asarray(places)
        own = np.searchsorted(starts, places, "right") - 1
        doubled = starts[own] == places
        ends = np.append(0, np.cumsum(1 + doubled))
        ids, ahead = np.repeat(own, 1 + doubled), np.zeros(ends[-1], bool)
        ahead[ends[1:][doubled] - 1] = True
        ids[ahead] = (ids[ahead] - 1) % len(starts)
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays([pa.array(ids.astype(np.int32)), pa.array(ahead)], names=["range", "ahead"]))

    rows = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"), place.alias("place"))
    rows = rows.select("*", F.explode(ranges("place")).alias("to")).select("id", "text", "place", "to.ahead", "to.range")
    return rows, len(starts)


def edit_response(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How every document's fingerprint reacts when the second half of its text is replaced.

    The last half of the code points (rounded down) gives way to as many from the start of the next document by `key`,
    or to all of that document if it is shorter; the first document follows the last. Per document: `key`, n_chars,
    edited_sha256, both fingerprints, near_edited (likeness of the two) and near_next (likeness to the next document).

    A null text counts as empty. Rows without a key come first; rows that repeat a key follow each other by text, and
    are sorted in one task. An empty table gives no rows.
    """
    rows, parts = with_next(documents, key, text)

    def run(batches):
        ids, own, ended = [], [], False
        for batch in batches:
            if ended:  # of equal first rows of the next range only one is needed
                continue
            new, ahead = batch.column("text").to_pylist(), batch.column("ahead").to_pylist()
            ended = True in ahead
            new = new[: ahead.index(True) + 1] if ended else new
            ids, own = ids + batch.column("id").to_pylist()[: len(new)], own + new
            edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(own, own[1:])]
            samples, changed = fingerprint_samples(pa.array(own, pa.large_string())), fingerprint_samples(pa.array(edited, pa.large_string()))
            columns = [
                pa.array(ids[:-1], pa.int64()),
                pa.array([len(a) for a in own[:-1]], pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                pa.array(fingerprint_texts(samples[:-1]), pa.string()),
                pa.array(fingerprint_texts(changed), pa.string()),
                pa.array((samples[:-1] == changed).mean(axis=1)),
                pa.array((samples[:-1] == samples[1:]).mean(axis=1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            ids, own = ids[-1:], own[-1:]

    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["long", "long", "string", "string", "string", "double", "double"]
    dealt = rows.repartitionById(parts, "range").sortWithinPartitions("ahead", "place", "text").select("id", "text", "ahead")
    return dealt.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds)))
