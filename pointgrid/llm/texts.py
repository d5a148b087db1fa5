"""Vectorised scanning of text columns inside Arrow tasks.

Texts stay UTF-8 bytes: an Arrow string column is one byte buffer with offsets, so words are found and
hashed for a megabyte of documents at a time with numpy, and no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are scanned at once; working memory is about sixty times this. A longer text is scanned alone.
CHUNK_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


@dataclass
class Chunk:
    """Consecutive rows of a batch: their bytes, and where each row's text starts (one more offset than rows)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Tokens:
    """Tokens of a chunk in reading order: byte spans and the row each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def byte_table(members: bytes | range | list[int]) -> np.ndarray:
    """A 256-entry table that is 1 for the given byte values."""
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return table


WHITE_SPACE = [0x20, *range(0x09, 0x0E)]
#: Everything but ASCII white space.
SPACED_WORDS = 1 - byte_table(WHITE_SPACE)
#: ASCII letters and digits, and every byte of a character beyond ASCII.
PLAIN_WORDS = byte_table([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cuts a text column into runs of whole rows of at most `limit` bytes (a longer text comes alone); null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Chunk(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def tokens(chunk: Chunk, classes: np.ndarray) -> Tokens:
    """Longest runs of bytes of one class, class 0 left out; a run never crosses from one row into the next."""
    if not len(chunk.data):
        return Tokens(*(np.zeros(0, np.int64),) * 3)
    kinds = classes[chunk.data]
    change = np.empty(len(kinds) + 1, bool)
    change[0] = change[-1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
    change[chunk.offsets] = True
    edges = np.flatnonzero(change)
    inside = kinds[edges[:-1]] > 0
    starts, ends = edges[:-1][inside], edges[1:][inside]
    return Tokens(starts, ends, np.searchsorted(chunk.offsets, starts, "right") - 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans from one prefix sum over the data; equal spans hash alike wherever they stand."""
    global _powers
    if len(_powers[0]) <= len(data):
        size = max(len(data) + 1, CHUNK_BYTES + 1)
        _powers = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, x, np.uint64))]) for x in (_MULTIPLIER, _INVERSE))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers[0][: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


def per_row(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Sums values by row number."""
    return np.bincount(rows, values, minlength=count)
