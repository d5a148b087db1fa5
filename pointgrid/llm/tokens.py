"""Exact token counts of whole texts for a sentencepiece model, by a compiled word transducer.

No piece of the model has a space behind another character, so what the model makes of a text falls apart at every
space that follows a word. The transducer reads one such stretch (spaces and the word behind them) per transition and
emits its number of tokens. Transitions are compiled with the library when a stretch is first seen. A running sum over
the emitted counts of a whole chunk gives the counts of its texts.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm import texts

#: Compiled transitions a worker holds; beyond, it starts anew, which costs time but changes no count.
MOST_TRANSITIONS = 2_000_000


class WordTransducer:
    """Token counts by hash of a stretch, compiled on demand."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if any("▁" in piece.lstrip("▁") for piece in pieces) or self.processor.encode("a") != self.processor.encode(["a"])[0]:
            raise ValueError("the model has pieces that go on behind a space, so its texts can't be counted word by word")
        self.forget()

    def forget(self) -> None:
        self.known, self.emits = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def emitted(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Token counts of stretches of bytes. The library puts a space before each, so `starts` lie behind the first one."""
        hashes, first, which = np.unique(texts.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        new = self.known[at] != hashes if len(self.known) else np.ones(len(hashes), bool)
        counts = np.zeros(len(hashes), np.int64)
        if len(self.known):
            counts[~new] = self.emits[at[~new]]
        if new.any():
            raw = data.tobytes()
            words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())]
            counts[new] = [len(ids) for ids in self.processor.encode(words, num_threads=1)]
            if len(self.known) + int(new.sum()) > MOST_TRANSITIONS:
                self.forget()
            known, emits = np.concatenate([self.known, hashes[new]]), np.concatenate([self.emits, counts[new]])
            order = np.argsort(known)
            self.known, self.emits = known[order], emits[order]
        return counts[which]

    def count(self, chunk: texts.Chunk) -> np.ndarray:
        """Token counts of a chunk's texts."""
        data, offsets = chunk.data, chunk.offsets
        if not len(data):
            return np.zeros(chunk.rows, np.int64)
        space = data == 0x20
        begins = space & ~np.append(False, space[:-1])
        heads = offsets[:-1][np.diff(offsets) > 0]
        begins[heads] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        is_head = np.zeros(len(data), bool)
        is_head[heads] = True
        inner = starts + ~is_head[starts]
        emitted = self.emitted(data, inner, ends)
        # A lone space at the end of a text is a token; the library gives nothing for the empty rest behind it.
        emitted[inner == ends] = 1
        total = np.append(0, np.cumsum(emitted))
        edges = np.searchsorted(starts, offsets)
        return total[edges[1:]] - total[edges[:-1]]


@cache
def _transducer(model: bytes) -> WordTransducer:
    return WordTransducer(model)


def count_tokens(documents: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Adds n_bytes, n_tokens and over_limit (more than `limit` tokens) to every row; a null text counts as empty.

    The counts are those of the library without begin, end or other added tokens. The model file is read on Spark's
    driver and sent to the tasks. Columns of the same names in the input are replaced.
    """
    with open(model_file, "rb") as file:
        model = documents.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def tokens(column: pa.Array) -> pa.Array:
        # The library writes spaces as this character, so one in a text is a space to it.
        column = pc.replace_substring(column.cast(pa.large_string()), "▁", " ")
        counts = [_transducer(model.value).count(chunk) for chunk in texts.chunks(column)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    columns = [f"`{c}`" for c in documents.columns if c.lower() not in ("n_bytes", "n_tokens", "over_limit")]
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    counted = documents.select(*columns, size.alias("n_bytes"), tokens(F.col(text)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
