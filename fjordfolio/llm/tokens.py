"""Token ids of whole texts, each distinct word encoded once.

The tokenizers this serves drop white space and never join characters across
it, nor an ASCII letter with an ASCII sign or digit. So a text's ids are the ids
of its words and signs in order. Corpora repeat their words; a table of words
seen lately saves most of the byte-pair merging.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fjordfolio.llm import words as w

#: Slots of the table of known words; a newer word takes the slot of an older one.
SLOTS = 1 << 21

#: Ids kept for known words before the table starts afresh.
KEPT_IDS = 1 << 24


def tokenizer_json(path: str) -> str:
    """A tokenizer file's content, read once on the driver and sent with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def encoder(content: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker, so that tasks share known words."""
    return WordEncoder(content)


class WordEncoder:
    """Encodes columns of text to one flat array of ids and an offset per text."""

    def __init__(self, content: str) -> None:
        self._tokenizer = Tokenizer.from_str(content)
        self._special = [token.content.encode() for token in self._tokenizer.get_added_tokens_decoder().values()]
        alone = [self._ids_of(part) for part in ("plain", ",", "words", ":(", "x")]
        if self._ids_of(" plain,\n words:(x ") != sum(alone, []):
            raise ValueError("this tokenizer's ids depend on more than single words")
        self._forget()

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._word = np.zeros(SLOTS, np.uint64)
        self._begin = np.zeros(SLOTS, np.int32)
        self._length = np.full(SLOTS, -1, np.int32)
        self._ids = np.zeros(1 << 16, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin (one entry more than texts)."""
        data = w.text_bytes(texts)[0].tobytes()
        # A special token's name is one token only if it stays whole.
        words = w.split(texts, w.SPACED_WORDS if any(name in data for name in self._special) else w.WORD_PARTS)
        if self._used > KEPT_IDS:
            self._forget()
        slot = (words.hash & np.uint64(SLOTS - 1)).astype(np.int64)
        begin, length = self._begin[slot], self._length[slot]
        new = np.flatnonzero((length < 0) | (self._word[slot] != words.hash))
        if len(new):
            _, one, which = np.unique(words.hash[new], return_index=True, return_inverse=True)
            one = new[one]
            new_begin, new_length = self._learn(data, words, one)
            begin[new], length[new] = new_begin[which], new_length[which]
            self._word[slot[one]] = words.hash[one]
            self._begin[slot[one]], self._length[slot[one]] = new_begin, new_length
        before = np.zeros(len(length) + 1, np.int64)
        np.cumsum(length, out=before[1:])
        source = np.repeat(begin - before[:-1], length)
        source += np.arange(len(source))
        return self._ids[source], before[words.first]

    def _learn(self, data: bytes, words: w.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self._ids_of(data[a:b].decode())
            for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)
        ]
        length = np.fromiter(map(len, ids), np.int32, len(ids))
        total = int(length.sum())
        if self._used + total > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], np.zeros(2 * (self._used + total), np.uint32)])
        self._ids[self._used : self._used + total] = np.fromiter((i for x in ids for i in x), np.uint32, total)
        begin = self._used + np.cumsum(length) - length
        self._used += total
        return begin.astype(np.int32), length
