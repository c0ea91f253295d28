"""Packing and token files against plain encoding of every text."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from fjordfolio.llm import packing, token_files, tokens
from fjordfolio.llm.storage import shared_folder

TEXTS = [
    "Plain words, and plain words again.",
    None,
    "",
    " \n\t ",
    "don't  stop — été, naïve… x²",
    "long " * 5000,
    "a<|endoftext|>b",
    "Plain words, and plain words again.",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 7, text, "x") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer())
    return {i * 7: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in enumerate(TEXTS)}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_files_round_trip(spark, documents, expected):
    path = shared_folder(spark, "test-token-files")
    token_files.write_token_files(documents, path)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    start = 0
    assert [row.doc_id for row in rows] == sorted(expected)
    for row in rows:
        ids = [*expected[row.doc_id], 1]
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == ids
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert token_files.document_tokens(spark, path, 28) == [*expected[28], 1]
    assert token_files.document_tokens(spark, path, 29) is None


def test_token_files_of_no_documents(spark, documents):
    path = shared_folder(spark, "test-no-token-files")
    token_files.write_token_files(documents.limit(0), path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_places_every_token_once(documents, expected):
    rows = packing.pack_documents(documents, size=64).collect()
    sequences = defaultdict(list)
    for row in rows:
        ids = [*expected[row.doc_id], 0][row.start : row.start + row.length]
        assert (row.start, len(ids), crc(ids)) == (row.piece * 64, row.length, row.ids_crc32)
        sequences[row.sequence_id].append((row.offset, row.length))
    pieces = Counter(row.doc_id for row in rows)
    assert pieces == {doc_id: -(-(len(ids) + 1) // 64) for doc_id, ids in expected.items()}
    for places in sequences.values():
        assert_no_gaps(places, 64)
    assert packing.pack_documents(documents.limit(0)).count() == 0


def assert_no_gaps(places, size):
    at = 0
    for offset, length in sorted(places):
        assert offset == at
        at += length
    assert at <= size


def test_plans_use_every_piece_and_fill_well():
    numbers = np.random.default_rng(3)
    for _ in range(200):
        size = int(numbers.integers(1, 50))
        counts = Counter(numbers.integers(1, size + 1, int(numbers.integers(0, 80))).tolist())
        plan = packing.plan_sequences(counts, size)
        sequences, placed = defaultdict(list), Counter()
        for length, _, sequence, offset, times in plan.places:
            placed[length] += times
            for k in range(times):
                sequences[sequence + k].append((offset, length))
        assert placed == counts
        assert len(sequences) == plan.sequences
        for places in sequences.values():
            assert_no_gaps(places, size)
    lengths = np.clip(numbers.lognormal(6.6, 0.8, 20000).astype(int), 1, 2048)
    least = -(-int(lengths.sum()) // 2048)
    assert packing.plan_sequences(Counter(lengths.tolist()), 2048).sequences <= 1.01 * least
