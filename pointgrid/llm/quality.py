"""Text quality by cumulative-link ordinal regression: expected grade and the chance of a usable text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm import ordinal, texts

#: Kinds of bytes that make up a token: lower-case letters, capitals, digits, signs; white space lies between.
KINDS = (
    texts.byte_table([*range(0x61, 0x7B), *range(0x80, 0x100)])
    + 2 * texts.byte_table(range(0x41, 0x5B))
    + 3 * texts.byte_table(range(0x30, 0x3A))
    + 4 * texts.byte_table([b for b in range(0x21, 0x7F) if not chr(b).isalnum()])
)


def style_features(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed runs of letters, capitals, digits and signs, runs that repeat the one before the last or the last
    word, and lengths; the value is the square root of the feature's share of the text's runs."""
    runs = texts.tokens(chunk, KINDS)
    if not len(runs.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    hashes = texts.span_hashes(chunk.data, runs.starts, runs.ends)
    kind, size = KINDS[chunk.data[runs.starts]].astype(np.uint64), np.minimum(runs.ends - runs.starts, 12).astype(np.uint64)
    rows, ids = [runs.rows, runs.rows], [ordinal.feature_ids(hashes), ordinal.feature_ids(texts.mixed(kind * np.uint64(16) + size), 1)]
    for back in (1, 2, 3):
        same = np.flatnonzero((hashes[back:] == hashes[:-back]) & (runs.rows[back:] == runs.rows[:-back]) & (kind[back:] < 3)) + back
        rows.append(runs.rows[same])
        ids.append(np.full(len(same), ordinal.feature_ids(np.array([back], np.uint64), 2)[0]))
    rows, ids, counts = ordinal.summed(np.concatenate(rows), np.concatenate(ids))
    total = np.bincount(runs.rows, minlength=chunk.rows)
    return rows, ids, np.sqrt(counts / total[rows])


def fit_quality(documents: DataFrame, labels: DataFrame, quality: str = "quality", toxic: str = "toxic", key: str = "doc_id", text: str = "text") -> ordinal.OrdinalModel:
    """Fits on ratings in three grades: 0 unusable, 1 usable but toxic, 2 good (at most `ordinal.TRAINING_ROWS` rows)."""
    rows, features, values, known = ordinal.labelled_features(documents, labels, style_features, [quality, toxic], key, text)
    grades = np.where(known[quality] > 0, np.where(known[toxic] > 0, 1, 2), 0)
    return ordinal.fit(rows, features, values, grades)


def score_quality(documents: DataFrame, model: ordinal.OrdinalModel, text: str = "text", least: float = 0.5) -> DataFrame:
    """Adds `expected_grade`, `usable_probability` (grade 1 or more) and `kept` (that probability is `least` or more).

    Every row is scored over its whole text; a null or empty text is scored as one without features. Columns of the
    same names in the input are replaced.
    """
    tails = ordinal.scorer(model, style_features)(F.col(text))
    struct = F.transform(F.array(tails), lambda p: F.struct(F.aggregate(p, F.lit(0.0), lambda a, b: a + b).alias("expected_grade"), p[0].alias("usable_probability"), (p[0] >= least).alias("kept")))
    keep = [F.col(f"`{c}`") for c in documents.columns if c.lower() not in ("expected_grade", "usable_probability", "kept")]
    return documents.select(*keep, F.inline(struct))
