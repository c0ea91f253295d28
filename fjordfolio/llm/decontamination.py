"""Benchmark decontamination: find and remove test items that leaked into documents.

The test items' word windows, a few thousand hashes per hundred items, go to
every task. Each task rolls the same windows over its documents, looks their
hashes up and compares the words themselves where a hash is found. Benchmarks too
large to send are joined instead: tasks look their documents' windows up in a filter
of fixed size, and only those it lets through meet the test items' windows.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.llm import words as w
from fjordfolio.llm.storage import saved

REPORT = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>"
)


@dataclass(frozen=True)
class TestWindows:
    """Windows of one length: sorted hashes, which hashes are worth a look, and what each stands for."""

    size: int
    keys: np.ndarray
    likely: np.ndarray
    items: dict[int, dict[bytes, set[str]]]

    def found(self, words: w.Words) -> Iterator[tuple[int, set[str]]]:
        """Start word and items of every window of these that occurs in `words`."""
        at, hashes = w.windows(words, self.size)
        some = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        some = some[np.isin(hashes[some], self.keys)]
        for start, key in zip(at[some].tolist(), hashes[some].tolist(), strict=True):
            items = self.items[key].get(_spelled(words, start, self.size))
            if items:
                yield start, items


def _spelled(words: w.Words, start: int, size: int) -> bytes:
    spans = zip(words.start[start : start + size].tolist(), words.end[start : start + size].tolist(), strict=True)
    return b" ".join(words.data[a:b].tobytes() for a, b in spans).lower()


def _can_be_sent(benchmark: DataFrame, most_bytes: int) -> bool:
    return (benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= most_bytes


def benchmark_windows(benchmark: DataFrame, size: int) -> list[TestWindows]:
    """All windows of a small benchmark's items (item_id, text), by length."""
    rows = benchmark.select(F.col("item_id").cast("string"), "text").dropna().collect()
    words = w.split(pa.array([row.text for row in rows], pa.string()), w.FOLDED_WORDS)
    by_size: dict[int, dict[int, dict[bytes, set[str]]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    lengths = words.count
    for length in sorted({min(size, n) for n in lengths.tolist() if n}):
        at, hashes = w.windows(words, length)
        item = words.text_of_word[at]
        own = np.minimum(lengths[item], size) == length
        for start, key, k in zip(at[own].tolist(), hashes[own].tolist(), item[own].tolist(), strict=True):
            by_size[length][key][_spelled(words, start, length)].add(rows[k].item_id)
    found = []
    for length, items in by_size.items():
        keys = np.array(sorted(items), np.uint64)
        likely = np.zeros(1 << 20, bool)
        likely[keys >> np.uint64(44)] = True
        found.append(TestWindows(length, keys, likely, {k: dict(v) for k, v in items.items()}))
    return found


@dataclass(frozen=True)
class Leaks:
    """What a batch of texts holds of the benchmark."""

    words: w.Words
    hit: np.ndarray
    items: dict[int, set[str]]

    @property
    def n_hit(self) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(self.hit)])
        return total[self.words.first[1:]] - total[self.words.first[:-1]]

    def contaminated(self, least_share: float) -> np.ndarray:
        return (self.n_hit > 0) & (self.n_hit / np.maximum(self.words.count, 1) >= least_share)

    def runs(self, k: int) -> list[tuple[int, int]]:
        """First word and end of every hit run of text `k`."""
        first, last = self.words.first[k : k + 2]
        change = np.diff(np.concatenate([[0], self.hit[first:last], [0]]).astype(np.int8))
        return list(zip(np.flatnonzero(change == 1).tolist(), np.flatnonzero(change == -1).tolist(), strict=True))


def leaks(texts: pa.Array, tests: list[TestWindows]) -> Leaks:
    words = w.split(texts, w.FOLDED_WORDS)
    items: dict[int, set[str]] = defaultdict(set)
    starts: list[int] = []
    sizes: list[int] = []
    for windows in tests:
        for start, of in windows.found(words):
            starts.append(start)
            sizes.append(windows.size)
            items[int(np.searchsorted(words.first, start, side="right")) - 1] |= of
    hit = w.covered(len(words.hash), np.array(starts, np.int64), np.array(sizes, np.int64))
    return Leaks(words, hit, items)


def contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    size: int = 13,
    least_share: float = 0.05,
    most_broadcast_bytes: int = 1 << 21,
) -> DataFrame:
    """How much of the `benchmark` (item_id, text) each document (doc_id, text) holds.

    Words are lower-cased runs of letters and digits. A window is `size`
    consecutive words of an item, or all words of a shorter item. Returns per
    document its words, the words inside any window's occurrence (n_hit), the
    items with occurring windows (n_items, their sorted ids, and the SHA-256 of
    those joined by commas) and whether at least `least_share` of its words,
    and at least one, are hit. Texts without words, NULL among them, are clean. Items
    without id or text are left out. Other columns are ignored, and repeated rows
    are reported once each. A benchmark of over `most_broadcast_bytes` of text is
    joined rather than sent to all tasks, with the same result.
    """
    if not _can_be_sent(benchmark, most_broadcast_bytes):
        report = _joined_report(documents.select("doc_id", "text"), benchmark, size, least_share)
        return report.select(*(name.split()[0] for name in REPORT.split(", ")))
    tests = benchmark_windows(benchmark, size)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                found = leaks(rows.column("text"), tests)
                items = [sorted(found.items.get(k, ())) for k in range(rows.num_rows)]
                yield pa.record_batch(
                    {
                        "doc_id": rows.column("doc_id").cast(pa.int64()),
                        "n_words": pa.array(found.words.count),
                        "n_hit": pa.array(found.n_hit),
                        "n_items": pa.array([len(x) for x in items], pa.int64()),
                        "items_sha256": pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]),
                        "contaminated": pa.array(found.contaminated(least_share)),
                        "items": pa.array(items, pa.list_(pa.string())),
                    }
                )

    return documents.select("doc_id", "text").mapInArrow(report, REPORT)


def without_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    spans_only: bool = False,
    size: int = 13,
    least_share: float = 0.05,
    most_broadcast_bytes: int = 1 << 21,
) -> DataFrame:
    """`documents` with all their columns, less the contaminated ones.

    With `spans_only`, contaminated documents stay and lose the stretches of
    text from the first to the last word of each hit run. Other documents are
    returned as they are. Parameters as in `contamination`.
    """
    at = documents.columns.index("text")
    if not _can_be_sent(benchmark, most_broadcast_bytes):
        bad = _joined_report(documents.select("doc_id", "text"), benchmark, size, least_share).filter("contaminated")
        bad = bad.select(F.col("doc_id").alias("_doc_id"), F.col("mark").alias("_mark"), F.col("runs").alias("_runs")).distinct()
        same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (_mark() == F.col("_mark"))
        if not spans_only:
            return documents.join(bad, same, "left_anti")
        return documents.join(bad, same, "left").drop("_doc_id", "_mark").mapInArrow(_without_runs(at), documents.schema)
    tests = benchmark_windows(benchmark, size)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                found = leaks(rows.column("text"), tests)
                bad = found.contaminated(least_share)
                if spans_only:
                    texts = rows.column("text").to_pylist()
                    for k in np.flatnonzero(bad).tolist():
                        texts[k] = _cut(texts[k], found.runs(k))
                    rows = rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))
                    yield rows
                else:
                    yield rows.filter(pa.array(~bad))

    return documents.mapInArrow(clean, documents.schema)


def _cut(text: str, runs: list[tuple[int, int]]) -> str:
    """The text without the stretches from each run's first word to the one before its end."""
    words = w.split(pa.array([text], pa.string()), w.FOLDED_WORDS)
    data, kept, at = text.encode(), [], 0
    for begin, end in runs:
        kept.append(data[at : int(words.start[begin])])
        at = int(words.end[end - 1])
    return b"".join([*kept, data[at:]]).decode()


def _without_runs(at: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the runs in a batch's last column from the text in column `at`."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, runs = batch.columns
            texts = [
                _cut(text, [(run["begin"], run["end"]) for run in own]) if own else text
                for text, own in zip(columns[at].to_pylist(), runs.to_pylist(), strict=True)
            ]
            columns[at] = pa.array(texts, columns[at].type)
            yield pa.record_batch(columns, names=batch.schema.names[:-1])

    return clean


#: Bits of the filter that tasks look windows up in: 16 MB, however large the benchmark.
FILTER_BITS = 27

#: Copies of each benchmark window, so that one found in very many documents fills no single task.
COPIES = 8


def _mark() -> Column:
    """Tells texts of one doc_id apart."""
    return F.md5(F.col("text").cast("binary"))


def _item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Every window of every item: its length, the filter bit of its hash, its words and the item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                words = w.split(rows.column("text"), w.FOLDED_WORDS)
                lengths = np.minimum(words.count, size)
                for length in np.unique(lengths[lengths > 0]).tolist():
                    at, hashes = w.windows(words, length)
                    item = words.text_of_word[at]
                    own = lengths[item] == length
                    yield pa.record_batch(
                        {
                            "length": pa.array(np.full(own.sum(), length, np.int32)),
                            "bit": pa.array((hashes[own] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)),
                            "words": pa.array([_spelled(words, k, length) for k in at[own].tolist()], pa.binary()),
                            "item": rows.column("item_id").take(pa.array(item[own])),
                        }
                    )

    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    return items.mapInArrow(cut, "length int, bit long, words binary, item string")


def _window_filter(windows: DataFrame) -> np.ndarray:
    """One bit for each value that the first `FILTER_BITS` bits of a hash can have, as bytes."""
    found = windows.groupBy(F.shiftright("bit", 3).alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(bit & 7 as int))")).alias("bits")
    )
    found = found.toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    bits[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return bits


def _joined_report(documents: DataFrame, benchmark: DataFrame, size: int, least_share: float) -> DataFrame:
    """The columns of `REPORT`, a mark of the text, and its hit runs of words (begin, end)."""
    windows = saved(_item_windows(benchmark, size), "benchmark-windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect())
    bits = _window_filter(windows)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                words = w.split(rows.column("text"), w.FOLDED_WORDS)
                for length in lengths:
                    at, hashes = w.windows(words, length)
                    bit = hashes >> np.uint64(64 - FILTER_BITS)
                    at = at[(bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                    text = words.text_of_word[at]
                    begin = at - words.first[text]
                    yield pa.record_batch(
                        {
                            "doc_id": rows.column("doc_id").take(pa.array(text)),
                            "mark": rows.column("mark").take(pa.array(text)),
                            "begin": pa.array(begin),
                            "end": pa.array(begin + length),
                            "words": pa.array([_spelled(words, k, length) for k in at.tolist()], pa.binary()),
                        }
                    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                n_words = pa.array(w.split(rows.column("text"), w.FOLDED_WORDS).count)
                yield pa.record_batch([rows.column("doc_id"), rows.column("mark"), n_words], names=["doc_id", "mark", "n_words"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", _mark().alias("mark"))
    # Words hold no spaces, so windows of different lengths never have equal words.
    items = windows.groupBy("words").agg(F.collect_set("item").alias("items"))
    items = items.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    found = texts.mapInArrow(likely, "doc_id long, mark string, begin long, end long, words binary")
    found = found.withColumn("copy", F.pmod(F.hash("doc_id", "mark"), F.lit(COPIES))).join(items, ["words", "copy"])

    in_order = Window.partitionBy("doc_id", "mark").orderBy("begin", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("_opens", F.coalesce(F.col("begin") > before, F.lit(True)).cast("int"))
    all_items = F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    runs = found.withColumn("_run", F.sum("_opens").over(in_order)).groupBy("doc_id", "mark", "_run")
    runs = runs.agg(F.min("begin").alias("begin"), F.max("end").alias("end"), all_items)
    hits = runs.groupBy(F.col("doc_id").alias("_doc_id"), F.col("mark").alias("_mark")).agg(
        F.sum(F.col("end") - F.col("begin")).alias("_hit"),
        F.array_sort(F.collect_list(F.struct("begin", "end"))).alias("runs"),
        all_items,
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("mark") == F.col("_mark"))
    report = texts.mapInArrow(counted, "doc_id long, mark string, n_words long").join(hits, same, "left")
    found_items = F.array_sort(F.coalesce("items", F.array().cast("array<string>")))
    report = report.withColumn("items", found_items).withColumn("n_hit", F.coalesce("_hit", F.lit(0)))
    return report.select(
        "doc_id",
        "mark",
        "runs",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") / F.greatest("n_words", F.lit(1)) >= least_share)).alias("contaminated"),
        "items",
    )
