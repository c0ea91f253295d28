"""Words and word windows of whole record batches, as NumPy arrays.

A batch of texts is one run of UTF-8 bytes with an offset per text. Words are
maximal runs of word bytes inside one text. Every word gets a 64-bit hash of
its bytes, and every window of consecutive words a 64-bit hash of its words,
without a Python step per word. NULL texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the memory of the arrays below.
CHUNK_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _byte_values(lower: bool) -> np.ndarray:
    """One well-mixed odd number for each byte; capitals share their small letter's if `lower`."""
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mixed(codes + np.uint64(1)) | np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers (the finalizer of SplitMix64)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass(frozen=True)
class WordRule:
    """Which bytes make up words, and how each byte counts in a word's hash.

    Where `kind` is given, a word also ends between a byte of kind 1 and one of kind 2.
    """

    is_word: np.ndarray
    value: np.ndarray
    kind: np.ndarray | None = None


def _rule(is_word: np.ndarray, lower: bool, kind: np.ndarray | None = None) -> WordRule:
    return WordRule(is_word, _byte_values(lower), kind)


_codes = np.arange(256)
_digit = (_codes >= 0x30) & (_codes <= 0x39)
_letter = ((_codes | 0x20) >= 0x61) & ((_codes | 0x20) <= 0x7A) & (_codes < 0x80)

#: Letters, digits and everything beyond ASCII; A-Z count as a-z.
FOLDED_WORDS = _rule(_digit | _letter | (_codes >= 0x80), lower=True)

_space = (_codes == 0x20) | ((_codes >= 0x09) & (_codes <= 0x0D))

#: Everything between ASCII white space, unchanged.
SPACED_WORDS = _rule(~_space, lower=False)

#: As before, but ASCII letters are apart from ASCII digits and signs. An apostrophe, or
#: anything beyond ASCII, stays with what it touches.
WORD_PARTS = _rule(
    ~_space, lower=False, kind=np.where(_letter, 1, np.where((_codes >= 0x80) | (_codes == ord("'")), 0, 2)).astype(np.uint8)
)


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order.

    `first` has one entry more than there are texts: text i has the words
    first[i] to first[i + 1]. `start` and `end` are byte positions in `data`.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def count(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.count)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each text; NULL is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[ends[0] : ends[-1]], ends - ends[0]


def split(texts: pa.Array, rule: WordRule) -> Words:
    data, offsets = text_bytes(texts)
    inside = rule.is_word[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    before[filled] = False
    if rule.kind is not None and len(data):
        kind = rule.kind[data]
        before[1:] &= kind[1:] * kind[:-1] != 2
    begins = inside & ~before
    start = np.flatnonzero(begins)
    # A word ends where a byte that isn't in a word follows, or another word begins.
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    end = np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    return Words(data, first, start, end, _word_hashes(data[inside], end - start, rule))


def _word_hashes(letters: np.ndarray, length: np.ndarray, rule: WordRule) -> np.ndarray:
    """`letters` are the word bytes only, so that each word follows the one before."""
    if not len(length):
        return np.zeros(0, np.uint64)
    begin = np.cumsum(length) - length
    powers = np.cumprod(np.full(int(length.max()), _MULTIPLIER))
    place = np.arange(len(letters)) - np.repeat(begin, length)
    return mixed(np.add.reduceat(rule.value[letters] * powers[place], begin))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start word and hash of every run of `size` words within one text."""
    total = len(words.hash) - size + 1
    if total <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    rolled = np.zeros(total, np.uint64)
    for k in range(size):
        rolled *= _MULTIPLIER
        rolled += words.hash[k : k + total]
    last = np.repeat(words.first[1:], words.count)[:total]
    at = np.flatnonzero(np.arange(total) + size <= last)
    return at, mixed(rolled[at])


def covered(words: int, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Marks each of `words` words that lies in a run of `size` words from one of `starts`."""
    change = np.zeros(words + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change[:-1]) > 0


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about `most` bytes of text; a longer text is a run of its own."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
