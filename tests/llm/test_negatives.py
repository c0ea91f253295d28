"""Hard negatives against comparing every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fjordfolio.llm.negatives import hard_negatives, pairs_above


def by_hand(rows, positives=5, negatives=3):
    """All negatives from all scores; `rows` are usable ones of vec_id, whole vector and label."""
    expected = []
    for anchor, own, label in rows:
        if anchor % 50:
            continue
        others = sorted((-int(own @ v), k, other) for k, v, other in rows if k != anchor and len(v) == len(own))
        for score, positive, _ in [x for x in others if x[2] == label][:positives]:
            fit = [x for x in others if x[2] != label and -50 * score <= -100 * x[0] <= -95 * score]
            expected += [(anchor, positive, r + 1, x[1], -score, -x[0]) for r, x in enumerate(fit[:negatives])]
    return sorted(expected)


@pytest.mark.parametrize("kind", ["random", "ties", "groups", "one label"])
def test_negatives_equal_comparing_all(spark, kind):
    numbers = np.random.default_rng(21)
    values = numbers.normal(0, 0.2, (900, 20))
    if kind == "ties":
        values = numbers.integers(-1, 2, (900, 20)) / 4.0
    if kind == "groups":
        # Vectors of very different lengths around a few middles, and one of zeros.
        values = (values[numbers.integers(0, 12, 900)] + values / 4) * numbers.exponential(1, (900, 1))
        values[50] = 0
    labels = numbers.integers(0, 4, 900) if kind != "one label" else np.arange(900) % 300 // 299
    rows = [(k, [float(x) for x in value], int(label), 7) for k, (value, label) in enumerate(zip(values, labels, strict=True))]
    usable = [(k, np.floor(256 * np.array(v)).astype(int), label) for k, v, label, _ in rows]
    usable += [(1000, np.array([128] * 3), 0), (1001, np.array([64] * 3), 0), (1002, np.array([60] * 3), 1)]
    rows += [(1000, [0.5] * 3, 0, 0), (1001, [0.25] * 3, 0, 0), (1002, [60 / 256] * 3, 1, 0)]
    rows += [(1050, None, 0, 0), (1100, [math.nan] * 20, 0, 0), (1150, [None] * 20, 0, 0), (1200, [0.5] * 20, None, 0), (1250, [], 0, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score long")
    found = hard_negatives(frame, F.col("vec_id") % 50 == 0, block_anchors=9, block_vectors=200)
    assert sorted(map(tuple, found.collect())) == by_hand(usable)


def test_no_rows_and_repeated_anchors(spark):
    rows = [(50, [1.0, 0.0], 1), (50, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2), (2, [0.75, 0.0], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = hard_negatives(frame, F.col("vec_id") == 50)
    assert sorted(map(tuple, found.collect())) == [(50, 1, 1, 2, 65536, 49152), (50, 1, 2, 2, 65536, 49152)]
    assert hard_negatives(frame.limit(0), F.col("vec_id") == 50).count() == 0


def test_few_pairs_are_completed():
    numbers = np.random.default_rng(22)
    weights = np.exp(-np.arange(64) / 12)
    vectors = np.floor(256 * numbers.normal(0, 1, (3000, 64)) * weights)
    scores = vectors[:40] @ vectors.T
    least = np.partition(scores, -20, axis=1)[:, -20]
    query, vector, score, completed = pairs_above(vectors[:40], vectors, least)
    assert sorted(zip(query.tolist(), vector.tolist(), strict=True)) == sorted(zip(*map(np.ndarray.tolist, np.nonzero(scores >= least[:, None])), strict=True))
    assert (score == scores[query, vector]).all()
    assert completed < scores.size / 20
