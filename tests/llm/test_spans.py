"""Repeated bytes and sorted suffixes against plain searches."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from fjordfolio.llm.spans import repeated_spans, spans_report, without_spans
from fjordfolio.llm.suffixes import repeated_starts, sorted_suffixes


def gone_by_hand(texts, size):
    """For each text, which of its bytes lie in a string of `size` bytes that stands at two places."""
    data = [(text or "").encode() for text in texts]
    count = Counter(text[a : a + size] for text in data for a in range(len(text) - size + 1))
    gone = [np.zeros(len(text), bool) for text in data]
    for text, own in zip(data, gone, strict=True):
        for a in range(len(text) - size + 1):
            if count[text[a : a + size]] > 1:
                own[a : a + size] = True
    return data, gone


def test_suffixes_are_sorted_and_repeats_found():
    numbers = np.random.default_rng(4)
    for letters in (1, 2, 2, 3, 200) * 20:
        text = numbers.integers(0, letters, int(numbers.integers(1, 90))).astype(np.uint8)
        wanted = numbers.random(len(text)) < numbers.choice([0.2, 0.9, 1])
        data = text.tobytes()
        order = sorted(np.flatnonzero(wanted).tolist(), key=lambda a: data[a:])
        assert sorted_suffixes(text, wanted, len(text) + 1).tolist() == order
        size = int(numbers.integers(1, 9))
        wanted[max(0, len(text) - size + 1) :] = False
        count = Counter(data[a : a + size] for a in np.flatnonzero(wanted))
        expected = [bool(x) and count[data[a : a + size]] > 1 for a, x in enumerate(wanted)]
        assert repeated_starts(text, wanted, size, rows=3).tolist() == expected


@pytest.fixture(scope="module")
def texts():
    numbers = np.random.default_rng(12)
    some = lambda n: "".join(numbers.choice(list("abcdé \n漢"), n))
    passages = [some(n) for n in (199, 200, 230, 900)]
    rows = [None, "", some(150), some(200), "a" * 5000, "ab" * 300, "\0" * 450, some(60_000), some(300) + passages[3] * 3]
    rows += [some(int(numbers.integers(0, 300))) + passages[k % 4] + some(k) for k in range(60)]
    # A header that all of these share, shorter than what counts as repeated in most of them.
    rows += [some(40) + passages[0][:150] + some(100) for _ in range(40)]
    return [*rows, rows[8], rows[20], rows[20]]


@pytest.mark.parametrize("size, most", [(200, 2000), (200, 3), (24, 2000), (24, 2)])
def test_report_equals_a_byte_by_byte_search(spark, texts, size, most, monkeypatch):
    monkeypatch.setattr("fjordfolio.llm.spans.STEP", 1 << 13)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    data, gone = gone_by_hand(texts, size)
    rows = repeated_spans(frame.repartition(5), size=size, most_contents=most)
    assert rows.columns == ["doc_id", "text", "spans", "_spans"]
    for row in rows.collect():
        found = np.zeros(len(data[row.doc_id]), bool)
        for start, length in row["_spans"] or []:
            found[start : start + length] = True
        assert (found == gone[row.doc_id]).all(), row.doc_id
    if most == 2000:
        for row in spans_report(frame.repartition(5), size=size).collect():
            own, out = data[row.doc_id], gone[row.doc_id]
            assert (row.n_bytes, row.n_removed) == (len(own), int(out.sum()))
            assert row.n_spans == int((out & ~np.append(False, out[:-1])).sum())
            assert row.kept_sha256 == hashlib.sha256(np.frombuffer(own, np.uint8)[~out].tobytes()).hexdigest()


def test_cleaning_keeps_whole_characters_and_odd_rows(spark):
    shared = "é" * 120
    rows = [(1, f"x{shared}", "a"), (1, f"yy{shared}end", "b"), (None, "short", "c"), (None, shared, "d"), (2, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    cleaned = without_spans(frame)
    assert cleaned.columns == frame.columns
    assert {tuple(row) for row in cleaned.collect()} == {
        (1, "x", "a"), (1, "yyend", "b"), (None, "short", "c"), (None, "", "d"), (2, None, None)
    }
    assert spans_report(frame.limit(0)).count() == 0
