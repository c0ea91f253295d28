"""Linear classifiers over hashed character runs, trained on a small sample and applied to all texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fjordfolio.llm import words as w

SPACE = 0x20
STEPS = 200
DECAY = 1e-4
#: Entries of a sample looked at together.
PART = 1 << 19


@dataclass(frozen=True)
class Features:
    """Runs of `sizes` bytes of lower-cased words with one space around each, hashed to 2**bits numbers."""

    sizes: tuple[int, ...]
    bits: int

    def runs(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size the feature of every run, text by text, and where each text's runs begin."""
        data, offsets = w.text_bytes(texts)
        rule = w.FOLDED_WORDS
        inside = rule.is_word[data]
        # Of what stands between two words one byte stays, as a space; every text begins with one.
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        before = np.concatenate([[0], np.cumsum(kept)])[offsets]
        value = np.where(inside, rule.value[data], np.uint64(SPACE))[kept]
        value = np.insert(value, before[:-1], np.uint64(SPACE))
        ends = before[1:] + np.arange(1, len(offsets))
        begins = np.concatenate([[0], ends[:-1]])
        rolled = np.full(len(value), 7, np.uint64)
        for size in range(1, max(self.sizes, default=0) + 1):
            rolled *= np.uint64(0x9E3779B97F4A7C15)
            rolled[: len(value) - size + 1] += value[size - 1 :]
            if size in self.sizes:
                # Runs over a text's end are the next text's concern; they go to a feature of their own, 0.
                found = (w.mixed(rolled) >> np.uint64(64 - self.bits)).astype(np.int32)
                last = np.maximum(ends - size + 1, begins)
                beyond = np.repeat(last, ends - last) + _counted(ends - last)
                found[beyond] = 0
                yield found, begins

    def rates(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text the features it has and the share of its runs that each makes up."""
        per_size = [np.split(found, begins[1:]) for found, begins in self.runs(texts)]
        for found in zip(*per_size, strict=True):
            which, count = np.unique(np.concatenate(found), return_counts=True)
            yield which, count / max(1, len(found[0]))

    def scores(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """The score of every text (rows) under each of the models in the columns of `weights`."""
        total = np.zeros((len(texts), weights.shape[1]))
        length = np.ones(len(texts))
        for found, begins in self.runs(texts):
            length = np.diff(begins, append=len(found))
            for k in range(weights.shape[1]):
                total[:, k] += np.add.reduceat(weights[:, k][found], begins)
        return total / length[:, None]


def _counted(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of `lengths` in turn."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


@dataclass(frozen=True)
class Sample:
    """Feature rates of some texts, row after row, with the rates' usual size divided out."""

    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    scale: np.ndarray
    count: int

    @classmethod
    def of(cls, sizes: list[int], feature: np.ndarray, value: np.ndarray, width: int) -> Sample:
        """From the numbers of features that the texts have, and these with their rates, text by text."""
        row = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        squares = cls(row, feature, value, np.ones(width), len(sizes)).totals(power=2) / len(sizes)
        # Features of few texts keep a small scale, or single texts would decide.
        scale = 1 / np.sqrt(squares + squares.sum() / 2000 + 1e-12)
        return cls(row, feature, value * scale.astype(np.float32)[feature], scale, len(sizes))

    def parts(self) -> Iterator[slice]:
        """Runs of entries, so that what is computed from them takes little memory at a time."""
        return (slice(a, a + PART) for a in range(0, len(self.row), PART))

    def totals(self, share: np.ndarray | None = None, power: int = 1) -> np.ndarray:
        """The sum of each feature's values, to a power, over all texts or by each text's `share`."""
        total = np.zeros(len(self.scale))
        for some in self.parts():
            value = self.value[some] ** power
            total += np.bincount(self.feature[some], value if share is None else value * share[self.row[some]], len(total))
        return total

    def take(self, rows: np.ndarray) -> Sample:
        place = np.full(self.count, -1, np.int32)
        place[rows] = np.arange(len(rows))
        on = place[self.row] >= 0
        return Sample(place[self.row[on]], self.feature[on], self.value[on], self.scale, len(rows))

    def telling(self, positive: np.ndarray, most: int) -> np.ndarray:
        """The at most `most` features whose rates differ most clearly between two groups of texts."""
        means = [self.totals(group) / max(1, group.sum()) for group in (positive, ~positive)]
        spread = np.sqrt(self.totals(power=2) / self.count)
        clear = np.abs(means[0] - means[1]) / (spread + 1e-3)
        return np.sort(np.argsort(-clear, kind="stable")[:most])

    def dense(self, features: np.ndarray) -> np.ndarray:
        place = np.full(len(self.scale), -1)
        place[features] = np.arange(len(features))
        found = np.zeros((self.count, len(features)), np.float32)
        for some in self.parts():
            column = place[self.feature[some]]
            on = column >= 0
            found[self.row[some][on], column[on]] = self.value[some][on]
        return found

    def fit(self, positive: np.ndarray, extra: np.ndarray, *, hinge: bool = False, most: int = 1000) -> np.ndarray:
        """Weights of all features, then of the `extra` columns and of a constant, to tell `positive` texts.

        The loss is the logistic one, or with `hinge` a support vector machine's squared one.
        """
        features = self.telling(positive, most)
        others = np.hstack([extra, np.ones((self.count, 1))]).astype(np.float32)
        columns = np.hstack([self.dense(features), others])
        sign = np.where(positive, 1, -1).astype(np.float32)
        weights = np.zeros(columns.shape[1], np.float32)
        mean, square = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, STEPS + 1):
            margin = sign * (columns @ weights)
            pull = 2 * np.maximum(0, 1 - margin) if hinge else 1 / (1 + np.exp(np.clip(margin, -50, 50)))
            gradient = -(sign * pull) @ columns / self.count
            gradient[: len(features)] += DECAY * weights[: len(features)]
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            pace = 0.1 * (1 - step / (STEPS + 1))
            weights -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        found = np.zeros(len(self.scale) + extra.shape[1] + 1)
        found[features] = weights[: len(features)] * self.scale[features]
        found[len(self.scale) :] = weights[len(features) :]
        return found

    def score(self, weights: np.ndarray) -> np.ndarray:
        """The features' part of each text's score; `weights` apply to plain rates, as `fit` gives them."""
        plain, total = weights / self.scale, np.zeros(self.count)
        for some in self.parts():
            total += np.bincount(self.row[some], plain[self.feature[some]] * self.value[some], self.count)
        return total


def sampled(rows: DataFrame, features: Features, label: str) -> tuple[list[str | None], Sample]:
    """Labels (a string column) and features of a bounded number of texts, computed where the texts are."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.chunks(batch, "text"):
                which, rate = zip(*features.rates(part.column("text")), strict=True)
                yield pa.record_batch(
                    {
                        "label": part.column(label),
                        "which": pa.array([x.astype("<i4").tobytes() for x in which], pa.binary()),
                        "rate": pa.array([x.astype("<f4").tobytes() for x in rate], pa.binary()),
                    }
                )

    table = rows.select("text", label).mapInArrow(found, "label string, which binary, rate binary").collect()
    width = 1 << features.bits
    if not table:
        return [], Sample.of([1], np.zeros(1, np.int32), np.zeros(1, np.float32), width)
    labels, sizes = [r.label for r in table], [len(r.which) // 4 for r in table]
    feature = np.concatenate([np.frombuffer(r.which, "<i4") for r in table])
    value = np.concatenate([np.frombuffer(r.rate, "<f4") for r in table])
    del table  # as large again as what was made of it
    return labels, Sample.of(sizes, feature, value, width)
