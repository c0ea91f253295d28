"""Vector codes against measuring every distance."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fjordfolio.llm.codes import Codebook, compressed_vectors, distances, nearest_entries, spread_out


def by_hand(vectors, parts, entries, rounds, scale):
    """Codes, errors and entries from all distances, in plain whole numbers."""
    whole = np.floor(np.array(vectors) * scale).astype(int)
    codes, errors, books = [], np.zeros(len(whole), int), []
    for part in np.array_split(whole, parts, axis=1):
        book = part[:entries].copy()
        nearest = lambda: ((part[:, None] - book[None]) ** 2).sum(axis=2)
        for _ in range(rounds):
            index = nearest().argmin(axis=1)
            for k in set(index.tolist()):
                book[k] = part[index == k].sum(axis=0) // (index == k).sum()
        codes.append(nearest().argmin(axis=1))
        errors += nearest().min(axis=1)
        books.append(book)
    return np.column_stack(codes), errors, books


@pytest.mark.parametrize("kind, width", [("random", 16), ("ties", 16), ("uneven", 14), ("huge", 8)])
def test_codes_equal_measuring_all(spark, kind, width):
    numbers = np.random.default_rng(5)
    values = numbers.normal(0, 0.2, (700, width))
    if kind == "ties":
        values = numbers.integers(-1, 2, (700, width)) / 4.0
    if kind == "huge":
        values *= 8000
    rows = [(k, [float(x) for x in value], k % 3 or None, b"x") for k, value in enumerate(values)]
    odd = [(-1, None, 1, b""), (-2, [math.nan] * width, 1, b""), (-3, [None] * width, 1, b""), (-4, [], 1, b""), (999, [0.5], 1, b"")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, code binary")
    found, books = compressed_vectors(frame.repartition(3), entries=30, rounds=3)
    codes, errors, expected = by_hand(values, 4, 30, 3, 1024)
    assert found.columns == ["vec_id", "label", "code", "_code", "error"]
    rows = {row.vec_id: row for row in found.collect()}
    assert sorted(rows) == list(range(700))
    for k, row in rows.items():
        assert (list(row["_code"]), row.error, row.label) == (codes[k].tolist(), errors[k], k % 3 or None)
    for book, entries in zip(books, expected, strict=True):
        assert (book.entries == entries).all()


def test_pivots_save_distances_where_vectors_form_groups():
    numbers = np.random.default_rng(6)
    middles = numbers.integers(-4000, 4000, (60, 8))
    parts = middles[numbers.integers(0, 60, 2000)] + numbers.integers(-50, 50, (2000, 8))
    book = Codebook(middles, spread_out(middles, 8))
    index, square, measured = nearest_entries(parts, distances(parts, book.pivots), book)
    every = ((parts[:, None] - middles[None]) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (square == every.min(axis=1)).all()
    assert measured < every.size / 10


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    found, books = compressed_vectors(frame)
    assert found.count() == 0 and found.columns == ["vec_id", "label", "code", "error"]
    assert books == []
