"""MinHash signatures, their bands, and exact Jaccard similarity within a block of texts."""

from __future__ import annotations

import numpy as np

from moraflow.llm.textarrays import mix

#: Bits that tell unlike texts apart before they are compared.
MARK_BITS = 128
_EMPTY = np.uint32(0xFFFFFFFF)


def banding(threshold: float, recall: float, most_hashes: int = 192) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    Of the choices within ``most_hashes`` the one with the longest bands is
    taken, since long bands let the fewest unlike pairs through.
    """
    for rows in range(16, 0, -1):
        bands = int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))
        if bands * rows <= most_hashes:
            return bands, rows
    return most_hashes, 1


def signatures(hashes: np.ndarray, firsts: np.ndarray, size: int) -> np.ndarray:
    """One MinHash value in each of ``size`` bins per text, from a single hash of every shingle.

    The upper half of a hash picks the bin, the lower half competes for its
    minimum.  A bin without a shingle takes the value of a pseudo-random filled
    bin, the same choice for every text, which keeps the chance of agreement
    equal to the Jaccard similarity.  Texts without shingles stay empty.
    """
    texts = len(firsts) - 1
    found = np.full(texts * size, _EMPTY, dtype=np.uint32)
    bins = ((hashes >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
    bins = bins.astype(np.int64) + np.repeat(np.arange(texts) * size, np.diff(firsts))
    np.minimum.at(found, bins, np.minimum(hashes.astype(np.uint32), _EMPTY - np.uint32(1)))
    found = found.reshape(texts, size)
    source = found.copy()
    row, at = np.nonzero((found == _EMPTY) & (np.diff(firsts) > 0)[:, None])
    attempt = 0
    while row.size:
        attempt += 1
        draw = mix(np.arange(size, dtype=np.uint64) * np.uint64(0x100000001B3) + np.uint64(attempt))
        value = source[row, (draw % np.uint64(size)).astype(np.int64)[at]]
        found[row, at] = value
        left = value == _EMPTY
        row, at = row[left], at[left]
    return found


def band_keys(found: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per text and band; equal keys mean equal values in all the band's rows."""
    keys = np.repeat(mix(np.arange(1, bands + 1, dtype=np.uint64))[None, :], len(found), axis=0)
    part = found[:, : bands * rows].reshape(len(found), bands, rows).astype(np.uint64)
    for row in range(rows):
        keys = mix(keys + part[:, :, row])
    return keys.view(np.int64)


def marks(found: np.ndarray) -> np.ndarray:
    """128 bits per text, one of each MinHash value, taken in turn; like texts agree in more of them.

    A text's bits are a row of two numbers.
    """
    bits = found[:, np.arange(MARK_BITS) % found.shape[1]] & np.uint32(1)
    return np.ascontiguousarray(np.packbits(bits.astype(bool), axis=1)).view(np.uint64)


def agreement(threshold: float, size: int) -> int:
    """Bits of their marks in which texts of similarity ``threshold`` agree at least, but for one in 30,000.

    Two MinHash values out of ``size`` are equal with the texts' similarity,
    and unequal ones share a bit half the time; four standard deviations are allowed.
    Values of a text with few shingles depend on each other, so no more than 64 count for that.
    """
    equal = (1 + threshold) / 2
    return max(0, int(MARK_BITS * (equal - 4 * np.sqrt(equal * (1 - equal) / min(64, size)))))


def similar(sets: list[np.ndarray], threshold: float, columns: int = 2048) -> np.ndarray:
    """Which pairs of the given sets of hashes have a Jaccard similarity of ``threshold`` or more.

    Shared members become columns of a 0/1 matrix, taken ``columns`` at a
    time; products of these matrices count the members that two sets share.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, member, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[member] > 1
    column = (np.cumsum(seen > 1) - 1)[member[shared]]
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        low, high = np.searchsorted(column, [start, start + columns])
        part = np.zeros((len(sets), columns), dtype=np.float32)
        part[owner[low:high], column[low:high] - start] = 1
        common += part @ part.T
    near = np.empty(common.shape, dtype=bool)
    for start in range(0, len(sets), 256):
        rows = slice(start, start + 256)
        either = sizes[rows, None] + sizes[None, :] - common[rows]
        near[rows] = (common[rows] > 0) & (common[rows] >= threshold * either - 1e-6)
    return near
