"""Benchmark windows in documents against a word-by-word search."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from fjordfolio.llm.decontamination import contamination, without_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(CAPITALS))


def by_hand(text, items):
    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        own = words(item)
        size = min(13, len(own))
        for a in range(len(own) - size + 1) if own else ():
            for b in range(len(doc) - size + 1):
                if doc[b : b + size] == own[a : a + size]:
                    hit.update(range(b, b + size))
                    found.add(str(item_id))
    joined = ",".join(sorted(found)).encode()
    bad = len(hit) > 0 and 20 * len(hit) >= len(doc)
    return len(doc), len(hit), len(found), hashlib.sha256(joined).hexdigest(), bad


@pytest.fixture(scope="module")
def tables(spark):
    numbers = np.random.default_rng(5)
    item = lambda n: " ".join(f"w{k}" for k in numbers.integers(0, 40, n))
    items = [(i, item(n)) for i, n in enumerate((40, 13, 14, 5, 1, 30))]
    items += [(6, None), (7, "..."), (10, items[0][1])]
    texts = [None, "", "?!", "w1", items[1][1].upper().replace(" ", ", "), "Été " * 30]
    for _ in range(60):
        _, leak = items[numbers.integers(0, 6)]
        cut = leak.split()[int(numbers.integers(0, 3)) :]
        texts.append(f"{item(numbers.integers(0, 600))}. {' - '.join(cut)}\n{item(20)}")
    documents = [(i, text, "x") for i, text in enumerate([*texts, texts[-1]])]
    return (
        spark.createDataFrame(documents, "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, text string"),
        documents,
        items,
    )


# Benchmarks within the limit are sent to all tasks; others are joined.
SENT_OR_JOINED = pytest.mark.parametrize("limit", [1 << 21, 10], ids=["sent", "joined"])


@SENT_OR_JOINED
def test_report_equals_a_word_by_word_search(tables, limit):
    documents, benchmark, texts, items = tables
    rows = {row.doc_id: row for row in contamination(documents, benchmark, most_broadcast_bytes=limit).collect()}
    assert len(rows) == len(texts)
    for doc_id, text, _ in texts:
        row = rows[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == by_hand(text, items)


@SENT_OR_JOINED
def test_removal_keeps_clean_documents_whole(tables, limit):
    documents, benchmark, texts, items = tables
    clean = {i: text for i, text, _ in texts if not by_hand(text, items)[-1]}
    kept = without_contaminated(documents, benchmark, most_broadcast_bytes=limit)
    assert kept.columns == documents.columns
    assert {row.doc_id: row.text for row in kept.collect()} == clean
    cut = without_contaminated(documents, benchmark, spans_only=True, most_broadcast_bytes=limit)
    cut = {row.doc_id: row.text for row in cut.collect()}
    assert len(cut) == len(texts)
    for doc_id, text, _ in texts:
        n_words, n_hit, *_ = by_hand(text, items)
        assert len(words(cut[doc_id])) == (n_words if doc_id in clean else n_words - n_hit)


@SENT_OR_JOINED
def test_empty_tables_and_repeated_rows(tables, limit):
    documents, benchmark, texts, _ = tables
    assert contamination(documents.limit(0), benchmark, most_broadcast_bytes=limit).count() == 0
    twice = contamination(documents.union(documents), benchmark.union(benchmark), most_broadcast_bytes=limit)
    once = contamination(documents, benchmark, most_broadcast_bytes=limit)
    assert sorted(twice.collect()) == sorted(once.union(once).collect())


def test_an_empty_benchmark_hits_nothing(tables):
    documents, benchmark, *_ = tables
    for limit in (0, -1):
        report = contamination(documents, benchmark.limit(0), most_broadcast_bytes=limit)
        assert report.filter("contaminated or n_hit > 0").count() == 0
