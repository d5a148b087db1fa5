"""Cumulative-link ordinal regression on hashed sparse features.

One weight vector is shared by all grades; ordered thresholds cut its score into grades:
P(grade >= k) = sigmoid(score - threshold[k-1]). The model is fitted on a bounded sample of labelled rows
(`TRAINING_ROWS`) and then scores any number of rows inside Arrow tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm import texts

#: Most labelled rows that a model is fitted on; picked by a hash of the key, so the same rows give the same model.
TRAINING_ROWS = 12_000
#: Hashed features are numbers below 2 ** FEATURE_BITS.
FEATURE_BITS = 20

#: Turns a chunk of texts into (row, feature, value) arrays, each (row, feature) at most once.
Features = Callable[[texts.Chunk], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def feature_ids(hashes: np.ndarray, kind: int = 0) -> np.ndarray:
    """Hashed features of one kind; equal hashes of different kinds get different numbers."""
    spread = texts.mixed(hashes + np.uint64(kind * 0x9E3779B9)) if kind else hashes
    return (spread >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def summed(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs and how often each occurs."""
    pairs, counts = np.unique(rows << FEATURE_BITS | features, return_counts=True)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1), counts


@dataclass
class OrdinalModel:
    """Weights of the features that matter, in order of their numbers, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ... as one column each; rows without features get what the thresholds alone say."""
        score = np.zeros(count)
        if len(self.features) and len(features):
            at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            known = self.features[at] == features
            score = np.bincount(rows[known], values[known] * self.weights[at[known]], minlength=count)
        return sigmoid(score[:, None] - self.thresholds)


def fit(rows: np.ndarray, features: np.ndarray, values: np.ndarray, grades: np.ndarray, least_rows: int = 3, least_z: float = 3.5, steps: int = 600, ridge: float = 1e-5) -> OrdinalModel:
    """Fits by full-batch gradient steps (Adam) on the features whose share differs between low and high grades.

    With fewer than two grades in the labels the model says that grade for every row.
    """
    present = np.unique(grades)
    top = int(grades.max()) if len(grades) else 1
    if len(present) < 2:
        level = int(present[0]) if len(present) else 0
        return OrdinalModel(np.zeros(0, np.int64), np.zeros(0), np.where(np.arange(1, max(top, 1) + 1) <= level, -20.0, 20.0))
    high = grades > 0 if (grades == 0).any() else grades > present[0]
    # A two-sample test on the values: noise words of a hashed vocabulary fall away before the fit.
    sums = lambda x=None: np.bincount(features, x, minlength=1 << FEATURE_BITS)
    seen, total, squares, upper = sums(), sums(values), sums(values * values), sums(values * high[rows])
    n, h = len(grades), int(high.sum())
    variance = np.maximum(squares / n - (total / n) ** 2, 1e-12)
    z = (upper / h - (total - upper) / (n - h)) / np.sqrt(variance * (1 / h + 1 / (n - h)))
    chosen = (np.abs(z) >= least_z) & (seen >= min(least_rows, max(1, n // 50)))
    keep = chosen[features]
    slot = np.cumsum(chosen) - 1
    r, c, v = rows[keep], slot[features[keep]], values[keep].astype(float)
    weights = np.zeros(int(chosen.sum()))
    share = np.array([np.clip((grades >= k).mean(), 1e-4, 1 - 1e-4) for k in range(1, top + 1)])
    cuts = np.log(1 / share - 1)
    first, second = np.zeros(len(weights) + top), np.zeros(len(weights) + top)
    reached = grades[:, None] >= np.arange(1, top + 1)
    for step in range(1, steps + 1):
        score = np.bincount(r, v * weights[c], minlength=n)
        tail = sigmoid(score[:, None] - cuts)
        # Each threshold is a yes-or-no question (is the grade at least k?) that shares the weights with the others.
        error = (tail - reached) / n
        slope = np.concatenate([np.bincount(c, v * error.sum(1)[r], minlength=len(weights)) + ridge * weights, -error.sum(0)])
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        move = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
        weights -= move[: len(weights)]
        cuts = np.maximum.accumulate(cuts - move[len(weights) :])
    return OrdinalModel(np.flatnonzero(chosen), weights, cuts)


def labelled_features(documents: DataFrame, labels: DataFrame, extract: Features, columns: list[str], key: str = "doc_id", text: str = "text", limit: int = TRAINING_ROWS):
    """Features of at most `limit` labelled documents, and their label columns, on the driver.

    Returns (rows, features, values, labels): labels is a dict of arrays. Rows with a null key or label are not used.
    """
    known = labels.select(key, *columns).dropna().dropDuplicates([key])
    sample = known.orderBy(F.xxhash64(F.col(key).cast("string")), key).limit(limit)
    # The sample has at most `limit` short rows, so it can be sent to every task.
    texts_of = documents.select(F.col(key), F.col(text).alias("text")).join(F.broadcast(sample), key)

    def run(batches):
        for batch in batches:
            for chunk in texts.chunks(batch.column("text")):
                rows, ids, values = extract(chunk)
                part = batch.slice(chunk.first_row, chunk.rows)
                cuts = np.searchsorted(rows, np.arange(chunk.rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (ids.astype(np.int32), values.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([*(part.column(c).cast(pa.int64()) for c in columns), *lists], names=[*columns, "ids", "vals"])

    schema = ", ".join(f"{c} long" for c in columns) + ", ids array<int>, vals array<float>"
    table = texts_of.mapInArrow(run, schema).toArrow().combine_chunks()
    if not table.num_rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), {c: np.zeros(0, np.int64) for c in columns}
    ids, values = table["ids"].combine_chunks(), table["vals"].combine_chunks()
    rows = np.repeat(np.arange(table.num_rows, dtype=np.int32), np.diff(ids.offsets.to_numpy()))
    return rows, ids.flatten().to_numpy(), values.flatten().to_numpy(), {c: table[c].to_numpy() for c in columns}


def scorer(model: OrdinalModel, extract: Features):
    """A Column function from text to the list of P(grade >= k), k = 1, 2, ...; null counts as an empty text."""

    @F.arrow_udf("array<double>")
    def tails(column: pa.Array) -> pa.Array:
        top = len(model.thresholds)
        parts = [model.tails(*extract(chunk), chunk.rows) for chunk in texts.chunks(column)]
        flat = np.concatenate(parts).ravel() if parts else np.zeros(0)
        return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, top, dtype=np.int32), pa.array(flat))

    return tails
