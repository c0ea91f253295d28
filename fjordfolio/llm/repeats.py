"""Substring dedup: drop passages that an earlier document already has.

A passage repeats where a window of `size` consecutive words also starts in a
document with a smaller doc_id. Windows are compared by 64-bit hash:

1. Each task hashes the windows of a few megabytes of text. What repeats in
   there is settled on the spot, so that a passage in every document costs one
   entry per few thousand documents. The rest goes out in blocks, by hash.
2. Each bucket of hashes finds which of its windows started earlier elsewhere.
3. These windows return to their documents, where the words they cover go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordfolio.llm import words as w

#: UTF-8 bytes a word takes with its space, roughly; only sizes the buckets.
BYTES_PER_WORD = 6


def free_name(frame: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of `frame` has it."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def repeated_windows(documents: DataFrame, *, size: int = 13, bucket_words: int = 4_000_000) -> DataFrame:
    """Hashes of each document's windows that also start in a document with a smaller doc_id.

    One row per doc_id and window. `bucket_words` is about how many windows a
    task compares at once, at 40 bytes each.
    """
    documents = documents.select("doc_id", "text")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // (BYTES_PER_WORD * bucket_words) + 1
    # Several for each task, so that they come out even.
    buckets = max(buckets, 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                rows = rows.sort_by("doc_id")
                words = w.split(rows.column("text"), w.SPACED_WORDS)
                at, hashes = w.windows(words, size)
                if not len(at):
                    continue
                docs = rows.column("doc_id").to_numpy()[words.text_of_word[at]]
                earliest = _earliest(hashes, docs)
                known = docs > earliest
                # Windows known to repeat only pass through, so any bucket will do; the document's spreads them.
                key = np.where(known, w.mixed(docs.astype(np.uint64)), hashes)
                bucket = ((key >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                ends = np.flatnonzero(np.diff(bucket[order], append=np.uint64(buckets))) + 1
                begins = np.concatenate([[0], ends[:-1]])
                hashes, docs, known = hashes[order], docs[order].astype(np.int64), known[order]
                spans = list(zip(begins.tolist(), ends.tolist(), strict=True))
                cut = lambda values: pa.array([values[a:b].tobytes() for a, b in spans], pa.binary())
                yield pa.record_batch(
                    {
                        "bucket": pa.array(bucket[order][begins].astype(np.int64)),
                        "hashes": cut(hashes), "known": cut(known),
                        "docs": pa.array([_steps(docs[a:b]) for a, b in spans], pa.binary()),
                    }
                )

    def later(table: pa.Table) -> pa.Table:
        whole = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
        hashes, known = whole("hashes", np.uint64), whole("known", bool)
        lengths = [len(x) // 8 for x in table.column("hashes").to_pylist()]
        docs = np.concatenate([_from_steps(*x) for x in zip(table.column("docs").to_pylist(), lengths, strict=True)])
        repeats = known.copy()
        open_ = np.flatnonzero(~known)
        repeats[open_] = docs[open_] > _earliest(hashes[open_], docs[open_])
        return pa.table({"doc_id": docs[repeats], "window": hashes[repeats].view(np.int64)})

    found = documents.mapInArrow(blocks, "bucket long, hashes binary, known binary, docs binary")
    return found.groupBy("bucket").applyInArrow(later, "doc_id long, window long")


def _steps(docs: np.ndarray) -> bytes:
    """Ascending doc_ids as the first one and the steps between them, in as few bytes as the largest step takes."""
    steps = np.diff(docs)
    kind = np.min_scalar_type(int(steps.max(initial=0)))
    return docs[:1].tobytes() + steps.astype(kind).tobytes()


def _from_steps(data: bytes, count: int) -> np.ndarray:
    docs = np.frombuffer(data, np.int64, 1).repeat(count)
    if count > 1:
        docs[1:] += np.cumsum(np.frombuffer(data, f"u{(len(data) - 8) // (count - 1)}", offset=8).astype(np.int64))
    return docs


def _earliest(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each window the smallest doc_id among the windows with its hash."""
    if not len(hashes):
        return docs
    order = np.argsort(hashes)
    ordered = hashes[order]
    begins = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    least = np.minimum.reduceat(docs[order], begins)
    found = np.empty_like(docs)
    found[order] = np.repeat(least, np.diff(begins, append=len(order)))
    return found


def _with_repeats(
    documents: DataFrame, size: int, bucket_words: int, schema: object, finish: Callable[..., pa.RecordBatch]
) -> DataFrame:
    """Call `finish` with rows of `documents`, the words of each text, and which of them repeat."""
    key, seen = free_name(documents, "_of"), free_name(documents, "_seen")
    windows = repeated_windows(documents, size=size, bucket_words=bucket_words)
    lists = windows.groupBy(F.col("doc_id").alias(key)).agg(F.collect_list("window").alias(seen))
    columns = documents.columns
    joined = documents.join(lists, documents["doc_id"] == lists[key], "left").select(
        *(documents[f"`{name}`"] for name in columns), seen
    )

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                lists = rows.column(seen)
                repeating = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False))
                some = w.split(rows.column("text").take(pa.array(repeating)), w.SPACED_WORDS)
                at, hashes = w.windows(some, size)
                cuts = np.searchsorted(at, some.first)
                texts = [(text or "").encode().split() for text in rows.column("text").to_pylist()]
                kept: list[np.ndarray | None] = [None] * len(texts)
                for k, row in enumerate(repeating.tolist()):
                    here = slice(cuts[k], cuts[k + 1])
                    own = lists[row].values.to_numpy().view(np.uint64)
                    starts = at[here][np.isin(hashes[here], own)] - some.first[k]
                    kept[row] = ~w.covered(int(some.count[k]), starts, size)
                yield finish(rows.select(columns), texts, kept)

    return joined.mapInArrow(cleaned, schema)


def repeats_report(documents: DataFrame, *, size: int = 13, bucket_words: int = 4_000_000) -> DataFrame:
    """What dropping repeated passages does to each document (doc_id, text).

    Words are what ASCII white space separates. Returns doc_id, n_words,
    n_removed and kept_sha256, of the kept words joined by one space, in UTF-8. NULL texts have no words. Texts of under `size`
    words keep all. Rows that share a doc_id count as one document. Other
    columns are ignored.
    """

    def report(rows: pa.RecordBatch, texts: list[list[bytes]], kept: list[np.ndarray | None]) -> pa.RecordBatch:
        left = [b" ".join(x if k is None else compress(x, k.tolist())) for x, k in zip(texts, kept, strict=True)]
        return pa.record_batch(
            {
                "doc_id": rows.column("doc_id").cast(pa.int64()),
                "n_words": pa.array([len(x) for x in texts], pa.int64()),
                "n_removed": pa.array([0 if k is None else int((~k).sum()) for k in kept], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in left]),
            }
        )

    columns = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return _with_repeats(documents.select("doc_id", "text"), size, bucket_words, columns, report)


def without_repeats(documents: DataFrame, *, size: int = 13, bucket_words: int = 4_000_000) -> DataFrame:
    """`documents` with all their columns and rows, less the passages that an earlier document has.

    A text that loses words has the rest joined by single spaces; it is empty
    if nothing is left. Every other text stays as it is.
    """
    at = documents.columns.index("text")

    def clean(rows: pa.RecordBatch, texts: list[list[bytes]], kept: list[np.ndarray | None]) -> pa.RecordBatch:
        old = rows.column("text").to_pylist()
        new = [
            text if k is None or k.all() else b" ".join(compress(x, k.tolist())).decode()
            for text, x, k in zip(old, texts, kept, strict=True)
        ]
        return rows.set_column(at, rows.schema.field(at), pa.array(new, rows.schema.field(at).type))

    return _with_repeats(documents, size, bucket_words, documents.schema, clean)
