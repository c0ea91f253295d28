"""Near-duplicate classes against comparing all pairs."""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pyarrow as pa

from fjordfolio.llm import near_duplicates as near
from fjordfolio.llm import words as w
from fjordfolio.llm.graph import connected


def roots(nodes, links):
    root = {x: x for x in nodes}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {x: top(x) for x in nodes}


def shingle_set(text):
    own = re.findall(r"\w+", (text or "").lower())
    return {tuple(own[k : k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def alike(a, b):
    return bool(a and b) and len(a & b) >= 0.8 * len(a | b)


def test_classes_equal_those_of_all_pairs(spark):
    numbers = np.random.default_rng(2)
    some = lambda n: [f"w{k}" for k in numbers.integers(0, 2000, n)]
    texts = [None, "", "?", "one two", "One, two!", "one two three"]
    for _ in range(12):
        own = some(int(numbers.integers(20, 400)))
        texts.append(" ".join(own))
        for edits in (0, 1, 3, 12):
            copy = list(own)
            for at in numbers.integers(0, len(own), edits * len(own) // 150):
                copy[at] = "changed"
            texts += [" ".join(copy), ", ".join(copy).upper()]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, key long")
    sets = [shingle_set(text) for text in texts]
    expected = roots(range(len(texts)), [p for p in combinations(range(len(texts)), 2) if alike(*(sets[i] for i in p))])
    rows = near.duplicate_classes(frame.repartition(4)).collect()
    assert {row.doc_id: row.class_id for row in rows} == expected
    assert len(rows) == len(texts)
    kept = near.one_of_each(frame)
    assert kept.columns == frame.columns
    assert {row.doc_id for row in kept.collect()} == set(expected.values())
    assert near.duplicate_classes(frame.limit(0)).count() == 0


def test_texts_far_from_the_most_connected_one_still_find_their_links(spark):
    # Texts made up for the test: each shares about three quarters with a common text, and pairs share more.
    common = [f"c{k}" for k in range(300)]
    texts = []
    for group in range(40):
        own = common[:260] + [f"g{group}x{k}" for k in range(60)]
        texts += [" ".join(own), " ".join(own[:-12] + [f"h{group}x{k}" for k in range(12)])]
    texts.append(" ".join(common))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [shingle_set(text) for text in texts]
    expected = roots(range(len(texts)), [p for p in combinations(range(len(texts)), 2) if alike(*(sets[i] for i in p))])
    assert len(set(expected.values())) == 41
    assert {row.doc_id: row.class_id for row in near.duplicate_classes(frame).collect()} == expected


def test_copies_that_differ_by_a_repeated_line_are_linked(spark):
    # Posts made up for the test: each pair has one text, and under it two signature lines, repeated 30 times.
    texts = []
    for pair in range(20):
        body = [f"p{pair}w{k}" for k in range(420)]
        texts += [" ".join(body + [f"{side}{pair}s{k}" for k in range(40)] * 30) for side in "ab"]
    assert all(alike(shingle_set(one), shingle_set(other)) for one, other in zip(texts[::2], texts[1::2], strict=True))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {row.doc_id: row.class_id for row in near.duplicate_classes(frame).collect()} == {k: k - k % 2 for k in range(40)}


def test_signatures_estimate_the_probability_jaccard_similarity():
    shared = " ".join(f"s{k}" for k in range(60))
    one, other = shared + " x" * 30, shared + " " + " ".join(f"t{k}" for k in range(20))
    texts, hashes = near.shingles(w.split(pa.array([one, other]), w.FOLDED_WORDS), 1)
    signed = near.signatures(texts, hashes, 2, 2000)
    weight = 1 + np.log(30)
    weights = np.array([[1] * 60 + [weight] + [0] * 20, [1] * 60 + [0] + [1] * 20])
    most = lambda i: np.maximum(weights[0] / weights[0, i], weights[1] / weights[1, i]).sum()
    exact = sum(1 / most(i) for i in range(60))
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.04


def test_connected_groups_of_chains_stars_and_rings(spark):
    numbers = np.random.default_rng(4)
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 202), (202, 200)]
    links += [(int(a) + 300, int(b) + 300) for a, b in numbers.integers(0, 80, (50, 2))]
    frame = spark.createDataFrame([links[k] for k in numbers.permutation(len(links))], "a long, b long")
    linked = [link for link in links if link[0] != link[1]]
    assert {row.node: row.root for row in connected(frame).collect()} == roots({x for link in linked for x in link}, linked)
