"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another. Each model sees the text's
features and the probabilities of the categories before it. In training these
come from models that haven't seen the text, as they will in use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordfolio.llm import words as w
from fjordfolio.llm.linear import Features, Sample, sampled

FEATURES = Features((5,), 16)
FOLDS = 3

#: Each category and the condition on a row of labels that puts a document in it, in the order of the chain.
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


def _probability(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def _chain(sample: Sample, truth: np.ndarray) -> np.ndarray:
    """A column of weights per category: all features, then earlier probabilities, then a constant."""
    width, count = len(sample.scale), truth.shape[1]
    earlier = np.zeros((sample.count, 0))
    chain = np.zeros((width + count, count))
    fold = np.arange(sample.count) % FOLDS
    for k in range(count):
        weights = sample.fit(truth[:, k], earlier)
        chain[: width + k, k], chain[-1, k] = weights[:-1], weights[-1]
        if k + 1 == count:
            break
        unseen = np.zeros(sample.count)
        for out in range(FOLDS):
            there, rest = np.flatnonzero(fold == out), np.flatnonzero(fold != out)
            weights = sample.take(rest).fit(truth[rest, k], earlier[rest])
            score = sample.take(there).score(weights[:width]) + earlier[there] @ weights[width:-1] + weights[-1]
            unseen[there] = _probability(score)
        earlier = np.column_stack([earlier, unseen])
    return chain


def toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    categories: dict[str, str] = CATEGORIES,
    sample_documents: int = 6000,
    least: float = 0.5,
) -> DataFrame:
    """The probability of each category for every whole text of `documents` (doc_id, text).

    `categories` maps names to conditions on `labels` (doc_id and what the
    conditions use), in the order of the chain. It is trained on at most
    `sample_documents` labelled texts, picked by a hash of doc_id. Labels of
    documents that aren't there, or with a category that is NULL, don't count. Returns doc_id, a
    probability column per category, and `flagged`, whether the last category's
    probability is at least `least`. Texts without words, and NULL, have
    probabilities of 0, as has every text if no label has a text. Other columns
    are ignored.
    """
    truth = F.concat(*(F.expr(condition).cast("int").cast("string") for condition in categories.values()))
    marks = labels.select(F.col("doc_id").alias("of"), truth.alias("marks"))
    # Labels of other documents would take places in the sample.
    known_ids = documents.select(F.col("doc_id").alias("of"))
    picked = marks.dropna().join(known_ids, "of", "left_semi").orderBy(F.xxhash64("of"), "of", "marks").limit(sample_documents)
    rows = documents.select("doc_id", "text").dropna().join(F.broadcast(picked), F.col("doc_id") == F.col("of"))
    known, sample = sampled(rows, FEATURES, "marks")
    width = len(sample.scale)
    chain = _chain(sample, np.array([[c == "1" for c in marks] for marks in known])) if known else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.chunks(batch, "text"):
                found = np.zeros((part.num_rows, len(categories)))
                if chain is not None:
                    scores = FEATURES.scores(part.column("text"), chain[:width]) + chain[-1]
                    for k in range(len(categories)):
                        found[:, k] = _probability(scores[:, k] + found[:, :k] @ chain[width : width + k, k])
                found[w.split(part.column("text"), w.FOLDED_WORDS).count == 0] = 0
                columns = [part.column("doc_id"), *(pa.array(x) for x in found.T), pa.array(found[:, -1] >= least)]
                yield pa.record_batch(columns, names=["doc_id", *categories, "flagged"])

    schema = ", ".join(["doc_id long", *(f"`{name}` double" for name in categories), "flagged boolean"])
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(predict, schema)
