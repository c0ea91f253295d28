"""Repeated passages against a window-by-window search."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from fjordfolio.llm.repeats import repeats_report, without_repeats


def by_hand(texts, size):
    first, kept = {}, {}
    split = {doc_id: (text or "").encode().split() for doc_id, text in texts}
    for doc_id in sorted(split):
        own = split[doc_id]
        for a in range(len(own) - size + 1):
            first.setdefault(tuple(own[a : a + size]), doc_id)
    for doc_id, own in split.items():
        gone = set()
        for a in range(len(own) - size + 1):
            if first[tuple(own[a : a + size])] < doc_id:
                gone.update(range(a, a + size))
        kept[doc_id] = [word for k, word in enumerate(own) if k not in gone]
    return split, kept


@pytest.fixture(scope="module")
def texts():
    numbers = np.random.default_rng(11)
    some = lambda n: " ".join(f"é{k}" for k in numbers.integers(0, 300, n))
    passages = [some(n) for n in (13, 14, 20, 60)]
    rows = [(900, None), (901, ""), (902, some(12)), (2, some(4000)), (903, "a b " * 40), (1, "a b " * 30)]
    for k in range(80):
        parts = [some(int(numbers.integers(0, 40))), passages[k % 4], some(5), passages[0]]
        rows.append((int(9000 - 7 * k), "\n ".join(parts)))
    return [*rows, (50000, rows[10][1]), (50001, rows[10][1])]


@pytest.mark.parametrize("size", [13, 3])
def test_report_equals_a_window_by_window_search(spark, texts, size):
    frame = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, _seen string")
    split, kept = by_hand(texts, size)
    rows = repeats_report(frame.repartition(5), size=size).collect()
    assert len(rows) == len(texts)
    for row in rows:
        left = kept[row.doc_id]
        assert row.n_words == len(split[row.doc_id])
        assert row.n_removed == row.n_words - len(left)
        assert row.kept_sha256 == hashlib.sha256(b" ".join(left)).hexdigest()


def test_cleaning_changes_only_texts_with_repeats(spark, texts):
    frame = spark.createDataFrame([(*row, "x") for row in texts], "doc_id long, text string, _seen string")
    split, kept = by_hand(texts, 13)
    rows = without_repeats(frame)
    assert rows.columns == frame.columns
    expected = {i: t if len(kept[i]) == len(split[i]) else b" ".join(kept[i]).decode() for i, t in texts}
    assert {row.doc_id: row.text for row in rows.collect()} == expected
    assert repeats_report(frame.limit(0)).count() == 0
