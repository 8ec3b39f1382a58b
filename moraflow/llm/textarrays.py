"""Words and shingles of many texts at once, as numpy arrays over an Arrow string column.

Spark hands a task its rows as Arrow batches.  A batch holds all its texts in
one byte buffer, so words are found and hashed for the whole buffer in a few
array operations instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Bytes of text handled in one go; bounds a task's memory whatever the batch size.
SLICE_BYTES = 4 << 20
LONG_WORD = 256

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD2 = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass
class Texts:
    """Some consecutive texts of a batch: rows ``first`` to ``first + len(offsets) - 1``."""

    first: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than there are texts

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in runs of about ``max_bytes``; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), len(column))
        part = offsets[start : stop + 1]
        yield Texts(start, data[part[0] : part[-1]], part - part[0])
        start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values *= _ODD
    values ^= values >> np.uint64(29)
    values *= _ODD2
    values ^= values >> np.uint64(32)
    return values


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one byte of every word, and where each text's words begin.

    Words are runs of anything but the six ASCII white-space characters.
    """
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    before = np.empty(len(data), dtype=bool)
    before[1:] = space[:-1]
    before[filled] = True
    after = np.empty(len(data), dtype=bool)
    after[:-1] = space[1:]
    after[filled[1:] - 1] = True
    after[-1] = True
    word = ~space
    starts = np.flatnonzero(word & before)
    ends = np.flatnonzero(word & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, eight bytes at a step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    size = ends - starts
    hashes = mix((eight[starts] & _KEEP[np.minimum(size, 8)]) + size.astype(np.uint64) * _ODD2)
    at = 8
    more = np.flatnonzero((size > 8) & (size <= LONG_WORD))
    while more.size:
        part = eight[starts[more] + at] & _KEEP[np.minimum(size[more] - at, 8)]
        hashes[more] = mix(hashes[more] * _ODD + part)
        at += 8
        more = more[size[more] > at]
    for i in np.flatnonzero(size > LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return hashes


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring windows read as one."""
    return mix(left * _ODD + (right ^ (right >> np.uint64(31))) * _ODD2)


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, built by doubling; the last ``size - 1`` places have none."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return words
    half = (size + 1) // 2
    part = windows(words, half)
    places = len(words) - size + 1
    return joined(part[:places], part[size - half : size - half + places])


def inside(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a window of ``size`` words lies within one text, and where each text's places begin."""
    count = np.maximum(np.diff(bounds) - size + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(count)])
    places = np.arange(firsts[-1]) + np.repeat(bounds[:-1] - firsts[:-1], count)
    return places, firsts


def word_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and where each text's begin.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    starts, ends, bounds = word_spans(texts)
    words = hash_spans(texts.data, starts, ends)
    places, firsts = inside(bounds, size)
    hashes = windows(words, size)[places] if len(places) else np.zeros(0, np.uint64)
    counts = np.diff(firsts)
    short = np.flatnonzero((np.diff(bounds) > 0) & (counts == 0))
    if not short.size:
        return hashes, firsts
    whole = np.zeros(len(short), np.uint64)
    for step in range(size - 1):
        at = bounds[short] + step
        live = at < bounds[short + 1]
        whole[live] = joined(whole[live], words[at[live]])
    hashes = np.insert(hashes, firsts[short], whole)
    counts[short] = 1
    return hashes, np.concatenate([[0], np.cumsum(counts)])


def char_shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` (at most 8) bytes, text by text; a shorter text has one, itself."""
    padded = np.concatenate([texts.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(texts.data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    length = np.diff(texts.offsets)
    count = np.where(length > 0, np.maximum(length - size + 1, 1), 0)
    firsts = np.concatenate([[0], np.cumsum(count)])
    places = np.arange(firsts[-1]) + np.repeat(texts.offsets[:-1] - firsts[:-1], count)
    hashes = eight[places] & _KEEP[size]
    short = np.flatnonzero((length > 0) & (length < size))
    hashes[firsts[short]] &= _KEEP[length[short]]
    return mix(hashes), firsts


def lines_of(texts: Texts) -> tuple[Texts, np.ndarray, np.ndarray]:
    """Every line as a text of its own, with the row it comes from and its number there.

    Lines end at line feeds, as ``split(text, '\\n')`` in SQL has them, so an empty text has one empty line.
    """
    feeds = np.flatnonzero(texts.data == 10)
    row_of_feed = np.searchsorted(texts.offsets, feeds, side="right") - 1
    count = np.bincount(row_of_feed, minlength=len(texts)) + 1
    row = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    starts = np.empty(len(row) + 1, np.int64)
    starts[:-1][number == 0] = texts.offsets[:-1]
    starts[:-1][number > 0] = feeds + 1
    starts[-1] = len(texts.data)
    gone = np.searchsorted(feeds, starts)
    return Texts(texts.first, texts.data[texts.data != 10], starts - gone), row, number
