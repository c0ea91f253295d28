"""Sort the suffixes of a byte string in two stages, and find what repeats in it.

A suffix that is smaller than the one starting a byte later is sorted directly.
All others follow from these: read in order, every sorted suffix tells where the
one starting a byte earlier goes, bucket by bucket of first bytes.
"""

from __future__ import annotations

import numpy as np


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the `wanted` suffixes (a mask), in the order of their first `depth` bytes at least."""
    if not wanted.any():
        return np.zeros(0, np.int64)
    begins = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    letters = text[begins]
    # A run of one byte is smaller than what follows it if a larger byte comes next; the end is smallest.
    smaller = np.repeat(np.append(letters[1:] > letters[:-1], False), np.diff(begins, append=len(text)))

    # Placing a suffix takes all after it, up to the next one that is sorted directly.
    direct = np.append(np.flatnonzero(smaller), len(text) - 1)
    last = np.flatnonzero(wanted & ~np.append(wanted[1:], False))
    change = np.zeros(len(text) + 1, np.int32)
    np.add.at(change, last, 1)
    np.add.at(change, direct[np.searchsorted(direct, last)] + 1, -1)
    needed = wanted | (np.cumsum(change[:-1]) > 0)

    starts = np.flatnonzero(needed & smaller)
    data = text.tobytes()
    keys = [data[a : a + depth] for a in starts.tolist()]
    starts = starts[np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)]
    cuts = np.searchsorted(text[starts], np.arange(257))

    larger: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        larger[text[-1]].append(np.array([len(text) - 1]))
    order = []
    for letter in range(256):
        bucket = []
        found = np.concatenate(larger[letter]) if larger[letter] else starts[:0]
        while len(found):
            bucket.append(found)
            before = found[found > 0] - 1
            found = before[needed[before] & (text[before] == letter)]
        bucket = np.concatenate([*bucket, starts[cuts[letter] : cuts[letter + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & (text[before] > letter)]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            ends = np.cumsum(np.bincount(first, minlength=256))
            for other in np.unique(first).tolist():
                larger[other].append(before[ends[other - 1] : ends[other]])
    order = np.concatenate(order)
    return order[wanted[order]]


def repeated_starts(text: np.ndarray, wanted: np.ndarray, size: int, rows: int = 1 << 15) -> np.ndarray:
    """Marks the `wanted` starts whose next `size` bytes equal those of another one.

    Every wanted start needs `size` bytes after it. Equal ones are neighbours in
    the sorted order, so common prefixes of neighbours tell.
    """
    order = sorted_suffixes(text, wanted, size)
    repeated = np.zeros(len(text), bool)
    if len(order) < 2:
        return repeated
    strings = np.lib.stride_tricks.sliding_window_view(text, size)
    for a in range(0, len(order) - 1, rows):
        here = order[a : a + rows + 1]
        some = strings[here]
        same = (some[1:] == some[:-1]).all(axis=1)
        repeated[here[1:][same]] = True
        repeated[here[:-1][same]] = True
    return repeated
