"""Benchmark texts inside training documents, found with suffix arrays over the documents.

Each task sorts the word positions of its documents into a suffix array and looks up every suffix of every benchmark
text by binary search. Only positions from which the benchmark's own vocabulary runs on for a whole window can match,
so only those are sorted; that leaves out no match. Windows that follow each other in the document and in an item then make
up the longest matches, each with its place in both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pointgrid.llm import texts

#: Consecutive words that make a match; a shorter benchmark text has to occur whole.
WINDOW = 13
#: A document is contaminated if at least one of this many of its words lies in a match.
WORDS_PER_HIT = 20
#: Benchmark texts are sent to the tasks in blocks of at most this many bytes, one pass over the documents for each.
BLOCK_BYTES = 32 << 20
#: Pairs of a place in a document and one in a benchmark text that are looked at together.
PAIRS_AT_ONCE = 1 << 21


@dataclass
class Needles:
    """A block of benchmark texts: vocabulary, distinct windows in order, and where each window stands.

    `places` are word numbers over the whole block with a gap after each item, those of window w from `place_starts[w]` on.
    `firsts` are the numbers of the items' first words, `sizes` their lengths in words.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    place_starts: np.ndarray
    places: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    names: list[str]


def _words(column: pa.Array) -> Iterator[tuple[texts.Chunk, texts.Tokens, np.ndarray]]:
    for chunk in texts.chunks(column):
        data = texts.LOWER[chunk.data]
        words = texts.tokens(texts.Chunk(chunk.first_row, data, chunk.offsets), texts.PLAIN_WORDS)
        yield chunk, words, texts.span_hashes(data, words.starts, words.ends)


def _left(rows: np.ndarray, count: int) -> np.ndarray:
    """For each word, how many words its row has from there on."""
    return np.cumsum(np.bincount(rows, minlength=count))[rows] - np.arange(len(rows))


def _keys(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, fill: int = 0) -> np.ndarray:
    """The words from each start as one fixed-size byte string that sorts like the word numbers; `fill` beyond the length."""
    at = starts[:, None] + np.arange(WINDOW)
    inside = np.arange(WINDOW) < lengths[:, None]
    words = np.where(inside, ids[np.minimum(at, len(ids) - 1)] + 1 if len(ids) else 0, fill)
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


def needles(items: list[tuple[str, str]]) -> Needles:
    """Prepares a block of (name, text) benchmark items; texts without words never match."""
    hashes, rows, before = [], [], 0
    for chunk, words, found in _words(pa.array([t for _, t in items], pa.large_string())):
        hashes.append(found)
        rows.append(words.rows + chunk.first_row)
    hashes, rows = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, np.int64), *rows])
    vocabulary, ids = np.unique(hashes, return_inverse=True)
    left = _left(rows, len(items))
    total = np.bincount(rows, minlength=len(items))[rows]
    begins = np.flatnonzero((left >= WINDOW) | (left == total))
    lengths = np.minimum(left[begins], WINDOW)
    keys = _keys(ids, begins, lengths)
    windows, first, which = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(which, kind="stable")
    counts = np.bincount(rows, minlength=len(items))
    firsts = np.cumsum(counts) - counts + np.arange(len(items))
    places = (begins + rows[begins])[order]
    return Needles(vocabulary, windows, lengths[first], np.searchsorted(which[order], np.arange(len(windows) + 1)), places, firsts, counts, [n for n, _ in items])


def find(chunk: texts.Chunk, words: texts.Tokens, hashes: np.ndarray, block: Needles) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and window numbers of all occurrences of the block's windows in a chunk of documents."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(hashes) or not len(block.windows):
        return none
    at = np.minimum(np.searchsorted(block.vocabulary, hashes), len(block.vocabulary) - 1)
    ids = np.where(block.vocabulary[at] == hashes, at, -1)
    # How far each position's run of benchmark words goes on within its row.
    ends = np.flatnonzero((ids < 0) | np.append(words.rows[1:] != words.rows[:-1], True))
    stop = ends[np.searchsorted(ends, np.arange(len(ids)))]
    runs = stop - np.arange(len(ids)) + (ids[stop] >= 0)
    suffixes = np.flatnonzero(runs >= block.lengths.min())
    if not len(suffixes):
        return none
    keys = _keys(ids, suffixes, np.minimum(runs[suffixes], WINDOW))
    order = np.argsort(keys, kind="stable")
    array, keys = suffixes[order], keys[order]
    low = np.searchsorted(keys, block.windows, "left")
    # A short item matches every suffix that begins with it: the upper end is past its continuation with any word.
    high = np.searchsorted(keys, _upper(block), "right")
    found = np.maximum(high - low, 0)
    offsets = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
    return array[offsets], np.repeat(np.arange(len(found)), found)


def _upper(block: Needles) -> np.ndarray:
    words = block.windows.astype(f"S{4 * WINDOW}").view(">u4").reshape(-1, WINDOW).copy()
    words[np.arange(WINDOW) >= block.lengths[:, None]] = 0xFFFFFFFF
    return np.ascontiguousarray(words).view(f"S{4 * WINDOW}").ravel()


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    for row in benchmark.select(F.col(item).cast("string"), text).where(F.col(text).isNotNull()).toLocalIterator():
        length = len(row[1].encode())
        if block and size + length > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0] or "", row[1]))
        size += length
    yield block


def _runs(shift: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins stretches of window starts (first, past-the-last) that follow each other with the same shift."""
    order = np.lexsort((start, shift))
    shift, start, stop = shift[order], start[order], stop[order]
    new = np.flatnonzero(np.append(True, (shift[1:] != shift[:-1]) | (start[1:] != stop[:-1]))) if len(shift) else order
    return shift[new], start[new], stop[np.append(new[1:], len(stop)) - 1] if len(new) else stop


def longest_matches(positions: np.ndarray, which: np.ndarray, rows: np.ndarray, block: Needles) -> tuple[np.ndarray, np.ndarray]:
    """The longest matches that occurrences of windows make up, and every (row, item) with an occurrence.

    Matches are rows of start, end, item and the start's word number in the item. A match may continue in either text
    only with another word.
    """
    order = np.argsort(positions, kind="stable")
    positions, which = positions[order], which[order]
    counts = block.place_starts[which + 1] - block.place_starts[which]
    parts, pairs = [], [np.zeros((0, 2), np.int64)]
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // PAIRS_AT_ONCE)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(positions)]):
        some = counts[low:high]
        at = np.repeat(block.place_starts[which[low:high]] - np.cumsum(some) + some, some) + np.arange(some.sum())
        place, start = block.places[at], np.repeat(positions[low:high], some)
        items = np.searchsorted(block.firsts, place, "right") - 1
        pairs.append(np.unique(np.stack([rows[start], items], 1), axis=0))
        parts.append(_runs(place - start, start, start + 1))
    shift, start, stop = _runs(*map(np.concatenate, zip(*parts)))
    place = shift + start
    items = np.searchsorted(block.firsts, place, "right") - 1
    # All windows of an item are equally long: an item shorter than a window is a single one.
    lengths = np.minimum(block.sizes[items], WINDOW)
    return np.stack([start, stop - 1 + lengths, items, place - block.firsts[items]], 1), np.unique(np.concatenate(pairs), axis=0)


MATCH = "struct<start: long, end: long, item: string, item_start: long>"
FOUND = f"struct<n_words: long, n_hit: long, matches: array<{MATCH}>, items: array<string>>"
FOUND_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("matches", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string()), ("item_start", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def _uncovered(matches: list[tuple[int, int, str, int]]) -> tuple[list[tuple[int, int, str, int]], int]:
    """The matches that don't lie within others, in order, and the number of words in them."""
    out, reached, hit = [], 0, 0
    for match in sorted(matches, key=lambda m: (m[0], -m[1], *m[2:])):
        if match[1] > reached:
            hit += match[1] - max(match[0], reached)
            reached = match[1]
            out.append(match)
    return out, hit


def _matcher(shared):
    """Adds a block's matches to those found before."""

    @F.arrow_udf(FOUND)
    def match(column: pa.Array, earlier: pa.Array) -> pa.Array:
        block, before, out = shared.value, earlier.to_pylist(), []
        for chunk, words, hashes in _words(column):
            counts = np.bincount(words.rows, minlength=chunk.rows)
            first = np.cumsum(counts) - counts
            matches, pairs = longest_matches(*find(chunk, words, hashes, block), words.rows, block)
            matches = matches[np.lexsort((-matches[:, 1], matches[:, 0]))]
            # Drops what lies within an earlier match, but keeps equal matches in several items for a choice by name.
            ends = np.maximum.accumulate(matches[:, 1])
            new = np.append(True, ends[1:] > ends[:-1])[: len(ends)]
            matches = matches[new | np.append(False, (matches[1:, :2] == matches[:-1, :2]).all(1))[: len(ends)]]
            match_rows = np.searchsorted(matches[:, 0], np.append(first, len(hashes)))
            pair_rows = np.searchsorted(pairs[:, 0], np.arange(chunk.rows + 1))
            for row in range(chunk.rows):
                old = before[chunk.first_row + row]
                found = [(m["start"], m["end"], m["item"], m["item_start"]) for m in old["matches"]] if old else []
                items = old["items"] if old else []
                if pair_rows[row] < pair_rows[row + 1]:
                    own = matches[match_rows[row] : match_rows[row + 1]].tolist()
                    found += [(a - int(first[row]), b - int(first[row]), block.names[i], at) for a, b, i, at in own]
                    items = sorted({*items, *(block.names[i] for i in pairs[pair_rows[row] : pair_rows[row + 1], 1])})
                found, hit = _uncovered(found)
                found = [dict(zip(("start", "end", "item", "item_start"), m)) for m in found]
                out.append({"n_words": int(counts[row]), "n_hit": hit, "matches": found, "items": items})
        return pa.array(out, FOUND_ARROW)

    return match


def find_contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Adds n_words, n_hit, matches, matched_items and contaminated to every document.

    Words are runs of letters and digits with A-Z in lower case. A word is hit if it lies in an occurrence of WINDOW
    consecutive words of a benchmark text, or of a whole shorter one. `matches` are the longest verbatim matches: start and
    end (past the last) as word numbers of the document, the item, and the start in the item. A match within another isn't
    listed, and of equal ones in several items only the first. `matched_items` has all items found, sorted as strings.
    A document is contaminated if it has a hit and at least one word of WORDS_PER_HIT is hit. Null and empty texts have
    no words. Columns of the same names in the input are replaced.
    """
    found = "__matches"
    frame = documents.withColumn(found, F.lit(None).cast(FOUND))
    shared = None
    for number, block in enumerate(_blocks(benchmark, item, item_text)):
        if number:
            # Only one block's index has to fit into a task's memory at a time.
            frame = frame.checkpoint()
            shared.unpersist()
        shared = documents.sparkSession.sparkContext.broadcast(needles(block))
        frame = frame.withColumn(found, _matcher(shared)(F.col(text), F.col(found)))
    new = {
        "n_words": F.col(f"{found}.n_words"),
        "n_hit": F.col(f"{found}.n_hit"),
        "matches": F.col(f"{found}.matches"),
        "matched_items": F.col(f"{found}.items"),
    }
    keep = [f"`{c}`" for c in documents.columns if c.lower() not in {*new, "contaminated"}]
    frame = frame.select(*keep, *(c.alias(n) for n, c in new.items()))
    return frame.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words")))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that aren't contaminated, with their columns as they came."""
    bare = documents.select(F.struct(*[f"`{c}`" for c in documents.columns]).alias("__row"), F.col(text).alias("__text"))
    clean = find_contamination(bare, benchmark, "__text", item, item_text).where(~F.col("contaminated"))
    return clean.select("__row.*")
