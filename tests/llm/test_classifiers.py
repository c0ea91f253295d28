"""Language and toxicity models: held-out accuracy on made-up texts, and texts without words."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fjordfolio.llm.language import languages, with_language
from fjordfolio.llm.toxicity import toxicity

# Made-up syllables for made-up languages; two of each family are alike.
SYLLABLES = {"en": "th ing er on the", "de": "th ung er en der", "fr": "eau ou re le qui", "es": "ció os re la que"}


@pytest.fixture(scope="module")
def texts():
    numbers = np.random.default_rng(8)
    rows = []
    for k in range(600):
        lang = list(SYLLABLES)[k % 4]
        own = SYLLABLES[lang].split()
        word = lambda own=own: "".join(numbers.choice(own, int(numbers.integers(1, 4))))
        text = [word() for _ in range(int(numbers.integers(5, 120)))]
        rude = k % 5 == 0
        for at in numbers.integers(0, len(text), 1 + len(text) // 20 if rude else 0):
            text[at] = "blockhead"
        rows.append((k, " ".join(text), lang if k % 7 else None, int(rude)))
    return [*rows, (601, None, "en", 1), (602, "", None, 0), (603, "12 ?!", "fr", 0), (604, "é", None, 0)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([row[:3] for row in texts], "doc_id long, text string, lang string").repartition(3)


def test_languages_of_texts_held_out(documents, texts):
    rows = {row.doc_id: row for row in languages(documents).collect()}
    assert len(rows) == len(texts)
    for row in rows.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1
    right = [rows[k].lang_pred == list(SYLLABLES)[k % 4] for k in range(600) if rows[k].held_out]
    assert np.mean(right) > 0.97
    assert {k: rows[k].lang_pred for k in (601, 602, 603)} == dict.fromkeys((601, 602, 603), "und")
    assert rows[604].lang_pred in SYLLABLES
    kept = with_language(documents)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {*range(600), 604}


def test_only_wanted_languages_stay(documents, texts):
    extra = documents.withColumns({"score": F.lit("x"), "lang_pred": F.lit(1), "held_out": F.lit(None).cast("long")})
    extra = extra.union(extra.filter("doc_id < 9"))
    kept = with_language(extra, keep=["en", "fr"])
    assert kept.columns == extra.columns
    ids = [row.doc_id for row in kept.collect() if row.doc_id < 600]
    wanted = {k for k in range(600) if k % 4 in (0, 2)}
    assert len(wanted ^ set(ids)) < 600 * 0.02
    assert all(ids.count(k) == 2 * (k in set(ids)) for k in range(9))


def test_languages_without_labels_or_rows(documents):
    assert {row.lang_pred for row in languages(documents.filter("lang is null")).collect()} == {"und"}
    assert languages(documents.limit(0)).count() == 0
    kept = with_language(documents.filter("lang is null or doc_id > 600").withColumn("lang", F.lit(None).cast("string")))
    assert {row.doc_id for row in kept.collect()} == {*range(0, 600, 7), 604}


def test_toxicity_of_unlabelled_texts(spark, documents, texts):
    labels = spark.createDataFrame(
        [(k, int(k % 3 == 0), rude) for k, _, _, rude in texts if k % 2], "doc_id long, quality long, toxic long"
    )
    rows = {row.doc_id: row for row in toxicity(documents, labels).collect()}
    assert len(rows) == len(texts)
    unseen = [(rows[k].flagged, bool(rude)) for k, text, _, rude in texts if k < 600 and k % 2 == 0]
    assert np.mean([a == b for a, b in unseen]) > 0.97
    assert [rows[k].toxic for k in (601, 602)] == [0, 0]
    assert not toxicity(documents, labels.limit(0)).filter("flagged").count()
    assert toxicity(documents.limit(0), labels).count() == 0


def test_toxicity_learns_nothing_from_open_labels_or_other_documents(spark, documents, texts):
    known = [(k, int(k % 3 == 0), rude) for k, _, _, rude in texts if k % 4 == 1]
    unknown = [(k, None if k % 4 else 1, None) for k, *_ in texts if k % 4 != 1]
    others = [(k, 1, 0) for k in range(10_000, 12_000)]
    found = []
    for rows in (known, known + unknown, known + others):
        labels = spark.createDataFrame(rows, "doc_id long, quality long, toxic long")
        found.append({row.doc_id: row.toxic for row in toxicity(documents, labels, sample_documents=len(known)).collect()})
    assert found[1] == pytest.approx(found[0], abs=0.01)
    assert found[2] == pytest.approx(found[0], abs=0.01)
