"""Language identification in two steps: the language family, then the language within it.

Closely related languages differ in other features than families do. So each
pair of families, and each pair of languages of one family, has a linear
support vector machine of its own, and the class that wins most pairs is taken.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.llm import words as w
from fjordfolio.llm.linear import Features, Sample, sampled

FEATURES = Features((1, 2, 3), 13)

#: Language codes by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "pt", "it", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"),
}

UNKNOWN = "und"


@dataclass(frozen=True)
class Contest:
    """One-versus-one machines among `names`: machine k tells names[first[k]] from names[second[k]]."""

    names: list[str]
    first: np.ndarray
    second: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(cls, sample: Sample, names: np.ndarray) -> Contest:
        known = sorted(set(names))
        pairs = list(combinations(range(len(known)), 2))
        weights = np.zeros((1 + (1 << FEATURES.bits), len(pairs)))
        for k, (a, b) in enumerate(pairs):
            rows = np.flatnonzero((names == known[a]) | (names == known[b]))
            own = sample.take(rows)
            weights[:, k] = own.fit(names[rows] == known[a], np.zeros((len(rows), 0)), hinge=True)
        return cls(known, *np.array(pairs, int).reshape(-1, 2).T, weights)

    def winners(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of machine margins the winner's number and how sure it is, from 0 to 1."""
        surest = 1 / (1 + np.exp(-2 * np.clip(margins, -50, 50)))
        votes = np.zeros((len(margins), len(self.names)))
        for k, (a, b) in enumerate(zip(self.first, self.second, strict=True)):
            # A machine's certainty breaks ties between classes of equally many wins.
            votes[:, a] += (margins[:, k] > 0) + surest[:, k] * 1e-3
            votes[:, b] += (margins[:, k] <= 0) + (1 - surest[:, k]) * 1e-3
        best = votes.argmax(axis=1)
        sure = np.ones(len(margins))
        for k, (a, b) in enumerate(zip(self.first, self.second, strict=True)):
            sure = np.where(best == a, np.minimum(sure, surest[:, k]), sure)
            sure = np.where(best == b, np.minimum(sure, 1 - surest[:, k]), sure)
        return best, sure


@dataclass(frozen=True)
class LanguageModel:
    families: Contest
    languages: list[Contest]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The language and the score of every text; `und` and 0 for texts without letters."""
        contests = [self.families, *self.languages]
        weights = np.hstack([c.weights for c in contests])
        margins = FEATURES.scores(texts, weights[:-1]) + weights[-1]
        margins = np.split(margins, np.cumsum([c.weights.shape[1] for c in contests])[:-1], axis=1)
        family, score = self.families.winners(margins[0])
        language = np.full(len(texts), UNKNOWN, object)
        for k, contest in enumerate(self.languages):
            own = np.flatnonzero(family == k)
            best, sure = contest.winners(margins[k + 1][own])
            language[own] = np.array(contest.names, object)[best]
            score[own] = np.minimum(score[own], sure)
        silent = ~_has_letter(texts)
        language[silent], score[silent] = UNKNOWN, 0
        return language, score


def _has_letter(texts: pa.Array) -> np.ndarray:
    data, offsets = w.text_bytes(texts)
    ascii_letters = np.concatenate([[0], np.cumsum(((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) & (data < 0x80))])
    found = np.diff(ascii_letters[offsets]) > 0
    for k in np.flatnonzero(~found).tolist():
        found[k] = any(map(str.isalpha, texts[k].as_py() or ""))
    return found


def train_languages(labelled: DataFrame, *, per_language: int = 500) -> LanguageModel | None:
    """A model of the languages in `labelled` (doc_id, text, lang); None if there are none.

    It learns from at most `per_language` texts of each language, picked by a
    hash of doc_id. Rows without text or lang don't count.
    """
    usable = labelled.select("doc_id", "text", "lang").dropna()
    # A first choice in 128 parts of each language leaves few candidates for the second, however common the language.
    picked = usable.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(128)).alias("part"))
    for groups in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    picked = picked.select(F.col("doc_id").alias("picked")).distinct()
    rows = usable.join(F.broadcast(picked), F.col("doc_id") == F.col("picked"))
    languages, sample = sampled(rows, FEATURES, "lang")
    if not languages:
        return None
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    names = np.array(languages, object)
    families = np.array([family.get(code, code) for code in languages], object)
    contest = Contest.train(sample, families)
    within = []
    for name in contest.names:
        rows_of = np.flatnonzero(families == name)
        within.append(Contest.train(sample.take(rows_of), names[rows_of]))
    return LanguageModel(contest, within)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def _predicted(documents: DataFrame, model: LanguageModel | None, schema: object, finish: Callable[..., pa.RecordBatch]) -> DataFrame:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                if model is None:
                    yield finish(rows, np.full(rows.num_rows, UNKNOWN, object), np.zeros(rows.num_rows))
                else:
                    yield finish(rows, *model.predict(rows.column("text")))

    return documents.mapInArrow(predict, schema)


def languages(documents: DataFrame, *, per_language: int = 500) -> DataFrame:
    """The language of every whole text of `documents` (doc_id, text, lang).

    Learns from lang where it is known, but never from the held-out fifth of
    doc_ids. Returns doc_id, held_out, lang_pred and score, from 0 to 1. Texts
    without a letter, and NULL, are `und`; so is every text if no language can
    be learned. Other columns are ignored.
    """
    model = train_languages(documents.filter(~held_out(F.col("doc_id"))), per_language=per_language)

    def report(rows: pa.RecordBatch, language: np.ndarray, score: np.ndarray) -> pa.RecordBatch:
        columns = [rows.column("doc_id"), rows.column("held_out"), pa.array(language, pa.string()), pa.array(score)]
        return pa.record_batch(columns, names=["doc_id", "held_out", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return _predicted(rows, model, "doc_id long, held_out boolean, lang_pred string, score double", report)


def with_language(documents: DataFrame, *, keep: Collection[str] | None = None, per_language: int = 500) -> DataFrame:
    """`documents` with all their columns, less those whose text is in no language or in an unwanted one.

    `keep` names the wanted languages; None keeps all. Texts without a letter, and
    NULL, have no language. If no language can be learned, all other texts are kept.
    The language is predicted from the text; its lang column doesn't decide. Repeated
    rows are kept or dropped together.
    """
    model = train_languages(documents.filter(~held_out(F.col("doc_id"))), per_language=per_language)
    wanted = None if keep is None else sorted(keep)

    def kept(rows: pa.RecordBatch, language: np.ndarray, _: np.ndarray) -> pa.RecordBatch:
        if model is None:
            return rows.filter(pa.array(_has_letter(rows.column("text")), pa.bool_()))
        good = language != UNKNOWN if wanted is None else np.isin(language.astype(str), wanted)
        return rows.filter(pa.array(good, pa.bool_()))

    return _predicted(documents, model, documents.schema, kept)
