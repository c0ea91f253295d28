"""Best-fit packing: put whole documents into as few fixed-length sequences as possible.

Only longer documents are cut. How many pieces there are of each length is a
table of at most `size` numbers, whatever the corpus. The plan is made from it:

1. The longest piece left leaves a gap. A single length, a pair or a triple of
   lengths that fills the gap exactly is taken as often as pieces last.
2. What no combination completes is packed longest first, each piece into the
   fullest sequence that still has room.

The plan names places by (length, rank). Pieces of one length are then ranked
in Spark and take their places.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.llm import tokens, words
from fjordfolio.llm.storage import saved

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Pieces of one length are ranked in so many groups, so that no length fills one task.
GROUPS = 256


@dataclass
class Plan:
    """`places` holds (length, first rank, first sequence, offset, how many sequences in a row)."""

    places: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    sequences: int = 0

    def add(self, lengths: tuple[int, ...], times: int, used: np.ndarray) -> None:
        offset = 0
        for length in lengths:
            self.places.append((length, int(used[length]), self.sequences, offset, times))
            used[length] += times
            offset += length
        self.sequences += times


def _pair(left: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two lengths that add up to `total` and are both there, the most unequal ones."""
    small = np.arange(1, total // 2 + 1)
    there = (left[small] > 0) & (left[total - small] > 0)
    if total % 2 == 0 and total:
        there[-1] = left[total // 2] > 1
    found = np.flatnonzero(there)
    return (total - int(small[found[0]]), int(small[found[0]])) if len(found) else None


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three lengths that fill `gap` exactly, given how many `left` there are of each."""
    if left[gap] > 0:
        return (gap,)
    if pair := _pair(left, gap):
        return pair
    for longest in np.flatnonzero(left[:gap])[::-1].tolist():
        if 3 * longest < gap:
            break
        left[longest] -= 1
        pair = _pair(left, gap - longest)
        left[longest] += 1
        if pair:
            return (longest, *pair)
    return None


def plan_sequences(counts: dict[int, int], size: int) -> Plan:
    """Where the pieces of each length go, in sequences of `size`."""
    plan, used = Plan(), np.zeros(size + 1, np.int64)
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    rest: list[tuple[int, int]] = []
    if left[size]:
        plan.add((size,), int(left[size]), used)
        left[size] = 0
    for length in range(size - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = exact_fill(left, size - length)
            left[length] += 1
            if fill is None:
                rest.append((length, int(left[length])))
                left[length] = 0
                break
            lengths = (length, *fill)
            times = min(int(left[x]) // lengths.count(x) for x in lengths)
            plan.add(lengths, times, used)
            for x in lengths:
                left[x] -= times
    for lengths, times in _best_fit(rest, size):
        plan.add(lengths, times, used)
    return plan


def _best_fit(rest: list[tuple[int, int]], size: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Longest first, each length into the fullest open sequences with room; alike sequences together."""
    gaps: list[int] = []
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = size - sum(lengths)
        if gap not in open_:
            bisect.insort(gaps, gap)
            open_[gap] = []
        open_[gap].append((lengths, times))

    for length, count in rest:
        while count:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                each = size // length
                if count >= each:
                    put((length,) * each, count // each)
                if count % each:
                    put((length,) * (count % each), 1)
                break
            gap = gaps[at]
            lengths, times = open_[gap].pop()
            if not open_[gap]:
                del open_[gap], gaps[at]
            each = min(gap // length, count)
            taken = min(times, count // each)
            put((*lengths, *(length,) * each), taken)
            if times > taken:
                put(lengths, times - taken)
            count -= taken * each
    for groups in open_.values():
        yield from groups


def pieces(documents: DataFrame, size: int, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Every document (doc_id, text) as token pieces of at most `size`: doc_id, piece, start, length, ids_crc32."""
    content = tokens.tokenizer_json(tokenizer or tokens.default_tokenizer())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in words.chunks(batch, "text"):
                ids, first = tokens.encoder(content).encode(rows.column("text"))
                ids = np.insert(ids, first[1:], end_id).astype("<u4", copy=False)
                length = np.diff(first) + 1
                begin = first[:-1] + np.arange(len(length))
                parts = -(-length // size)
                doc = np.repeat(np.arange(len(length)), parts)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
                start = piece * size
                long = np.minimum(length[doc] - start, size)
                at = begin[doc] + start
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(at.tolist(), (at + long).tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": rows.column("doc_id").take(pa.array(doc)),
                        "piece": pa.array(piece, pa.int32()),
                        "start": pa.array(start, pa.int64()),
                        "length": pa.array(long, pa.int64()),
                        "ids_crc32": pa.array(crc, pa.int64()),
                    }
                )

    return documents.select("doc_id", "text").mapInArrow(cut, PIECES)


def ranked(rows: DataFrame, groups: int = GROUPS) -> DataFrame:
    """`rows` with a `rank` from 0 among those of the same length; the same ranks however the job runs."""
    rows = rows.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = rows.groupBy(F.col("length").alias("_length"), F.col("_group").alias("_of")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_length", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32"))
    placed = rows.withColumn("_within", within).join(
        sizes, (F.col("length") == F.col("_length")) & (F.col("_group") == F.col("_of"))
    )
    return placed.withColumn("rank", F.col("_before") + F.col("_within") - 1).drop(
        "_group", "_within", "_length", "_of", "_before"
    )


def pack_documents(
    documents: DataFrame, *, size: int = 2048, tokenizer: str | None = None, end_id: int = 0
) -> DataFrame:
    """Pack all `documents` (doc_id, text) into sequences of at most `size` tokens.

    `tokenizer` is the path of a tokenizers file; `end_id` ends every document.
    Returns a row per piece: doc_id, piece (from 0), start (the document's ids
    before it), length, ids_crc32, sequence_id and offset, its place there.
    Offsets in a sequence have no gaps. NULL and empty texts are documents of
    `end_id` alone; repeated rows are packed each; an empty table gives no
    rows; other columns are ignored.
    """
    found = saved(pieces(documents, size, tokenizer, end_id), "pieces")
    counts = {row.length: row.n for row in found.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = np.array(sorted(plan_sequences(counts, size).places), np.int64).reshape(-1, 5)
    lengths = np.searchsorted(places[:, 0], np.arange(size + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = np.empty(len(length), np.int64)
            for one in np.unique(length).tolist():
                rows = length == one
                ranks = places[lengths[one] : lengths[one + 1], 1]
                at[rows] = lengths[one] + np.searchsorted(ranks, rank[rows], side="right") - 1
            _, first_rank, sequence, offset, _ = places[at].T
            kept = [batch.column(k) for k in range(5)]
            yield pa.record_batch(
                [*kept, pa.array(sequence + rank - first_rank), pa.array(offset)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"],
            )

    return ranked(found).mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
