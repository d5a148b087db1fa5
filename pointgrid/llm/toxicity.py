"""Toxicity severity of documents by cumulative-link ordinal regression on the words and word beginnings they hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm import ordinal, texts

#: Lengths in bytes of the word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: A toxic document gets one grade more for each of these numbers of different tell-tale words that it reaches.
GRADE_STEPS = (1, 3, 6)
#: Chance of a grade above 0 from which a document counts as toxic; clean texts lie near 0.
REJECT_FROM = 0.3


def word_features(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and word beginnings of each text in lower case, each once with value 1."""
    chunk = texts.Chunk(chunk.first_row, texts.LOWER[chunk.data], chunk.offsets)
    words = texts.tokens(chunk, texts.PLAIN_WORDS)
    rows, ids = [words.rows], [ordinal.feature_ids(texts.span_hashes(chunk.data, words.starts, words.ends))]
    for kind, size in enumerate(BEGINNINGS, 1):
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        rows.append(words.rows[longer])
        ids.append(ordinal.feature_ids(texts.span_hashes(chunk.data, starts, starts + size), kind))
    rows, ids, _ = ordinal.summed(np.concatenate(rows), np.concatenate(ids))
    return rows, ids, np.ones(len(rows))


def severity_grades(rows: np.ndarray, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Severity grades for yes-or-no labels: 0 for clean, then more for more tell-tale features.

    A tell-tale feature occurs in at least three toxic documents and, relative to their numbers, twenty times as
    often in toxic as in clean ones. A toxic document without any has grade 1.
    """
    width = 1 << ordinal.FEATURE_BITS
    bad = np.bincount(features, toxic[rows] > 0, minlength=width)
    good = np.bincount(features, minlength=width) - bad
    share = max(int((toxic > 0).sum()), 1) / max(int((toxic <= 0).sum()), 1)
    telling = (bad >= 3) & (bad > 20 * share * good)
    found = np.bincount(rows, telling[features], minlength=len(toxic)) if len(rows) else np.zeros(len(toxic))
    grade = sum((found >= step * (1 + len(BEGINNINGS))).astype(int) for step in GRADE_STEPS)
    return np.where(toxic > 0, np.maximum(grade, 1), 0)


def fit_toxicity(documents: DataFrame, labels: DataFrame, toxic: str = "toxic", key: str = "doc_id", text: str = "text") -> ordinal.OrdinalModel:
    """Fits the severity model on at most `ordinal.TRAINING_ROWS` labelled documents (`toxic`: 0 or 1)."""
    rows, features, values, known = ordinal.labelled_features(documents, labels, word_features, [toxic], key, text)
    return ordinal.fit(rows, features, values, severity_grades(rows, features, known[toxic]))


def score_toxicity(documents: DataFrame, model: ordinal.OrdinalModel, text: str = "text", least: float = REJECT_FROM) -> DataFrame:
    """Adds `severity` (expected grade, 0 is clean) and `toxic` (grade 1 or more has probability `least` or more).

    Every row is scored over its whole text. A null or empty text is scored as a text without words. Columns of the
    same names in the input are replaced.
    """
    tails = ordinal.scorer(model, word_features)(F.col(text))
    struct = F.transform(F.array(tails), lambda p: F.struct(F.aggregate(p, F.lit(0.0), lambda a, b: a + b).alias("severity"), (p[0] >= least).alias("toxic")))
    keep = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("severity", "toxic")]
    return documents.select(*keep, F.inline(struct))


def drop_toxic(documents: DataFrame, model: ordinal.OrdinalModel, text: str = "text", least: float = REJECT_FROM) -> DataFrame:
    """The documents that the model does not reject, with their columns as they came."""
    return documents.where(ordinal.scorer(model, word_features)(F.col(text))[0] < least)
