"""Short codes for vectors: each part of a vector becomes the number of a codebook's nearest entry.

Codebooks are learned in rounds over all vectors. Nearest entries are found with
pivots: a few fixed points, whose distance to every part is computed once and
written down. By the triangle inequality, a part and an entry are at least as far
apart as their distances to any pivot differ. So each round measures the entries'
distances to the pivots, starts with the entry of the lowest bound, and computes
exact distances only to entries that could still be as near.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from fjordfolio.llm.repeats import free_name
from fjordfolio.llm.storage import saved

#: Vectors looked at together in a task.
ROWS = 4096
#: Scaled components beyond this count as this, so that squared distances stay whole numbers of 64 bits.
MOST = 2**24


def is_whole(vector: str) -> Column:
    """Whether a vector is there, without NULL or values that aren't finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.col(vector).isNotNull() & finite


def scaled(vector: str, scale: int) -> Column:
    """Components times `scale`, rounded down, and at most MOST either way."""
    most = F.lit(float(MOST))
    return F.transform(
        vector, lambda x: F.greatest(-most, F.least(most, F.floor(x.cast("double") * scale).cast("double"))).cast("int")
    )


@dataclass(frozen=True)
class Codebook:
    """Entries for one part of the vectors, and the fixed points to compare distances with."""

    entries: np.ndarray
    pivots: np.ndarray


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distance of each of `points` to each of `others`."""
    return np.column_stack([np.sqrt(((points - other) ** 2).sum(axis=1).astype(float)) for other in others])


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` of `points`, each as far from those before as can be, in sum."""
    total, chosen = distances(points, points[:1])[:, 0], []
    for k in range(min(count, len(points))):
        chosen.append(int(np.argmax(total)))
        new = distances(points, points[chosen[-1:]])[:, 0]
        total = new if k == 0 else total + new
        total[chosen] = -1
    return points[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest entry of each part (the lowest of several) and its squared distance.

    Also returns how many exact distances that took.
    """
    entries = book.entries
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    kind = float if int(largest) ** 2 * 4 * max(1, parts.shape[1]) < 2**53 else np.int64  # exact either way
    parts, entries = parts.astype(kind), entries.astype(kind)
    lengths, own = (entries**2).sum(axis=1), (parts**2).sum(axis=1)
    bound = np.zeros((len(entries), len(parts)))
    for theirs, ours in zip(distances(book.entries, book.pivots).T, to_pivots.T, strict=True):
        np.maximum(bound, np.abs(theirs[:, None] - ours), out=bound)
    bound *= 1 - 1e-9  # for rounding
    index = bound.argmin(axis=0)
    best = ((parts - entries[index]) ** 2).sum(axis=1)
    reach, measured = np.sqrt(best.astype(float)), len(parts)
    for k in range(len(entries)):
        rows = np.flatnonzero(bound[k] <= reach)
        square = own[rows] - 2 * (parts[rows] @ entries[k]) + lengths[k]
        measured += len(rows)
        nearer = (square < best[rows]) | ((square == best[rows]) & (k < index[rows]))
        rows, square = rows[nearer], square[nearer]
        index[rows], best[rows], reach[rows] = k, square, np.sqrt(square.astype(float))
    return index, best.astype(np.int64), measured


def _matrix(column: pa.Array, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)


def _assigned(batch: pa.RecordBatch, books: list[Codebook]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list, list]]:
    """Runs of rows with their parts, and the index and squared distance of each part's entry."""
    widths = np.cumsum([0, *(book.entries.shape[1] for book in books)])
    cuts = np.cumsum([0, *(len(book.pivots) for book in books)])
    for begin in range(0, batch.num_rows, ROWS):
        rows = batch.slice(begin, ROWS)
        whole = _matrix(rows.column("whole"), rows.num_rows, np.int64)
        away = _matrix(rows.column("to_pivots"), rows.num_rows, float)
        parts = [whole[:, a:b] for a, b in zip(widths[:-1], widths[1:], strict=True)]
        found = [
            nearest_entries(part, away[:, a:b], book)
            for part, a, b, book in zip(parts, cuts[:-1], cuts[1:], books, strict=True)
        ]
        yield rows, parts, [x[0] for x in found], [x[1] for x in found]


def _moved(rows: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Codebooks with every entry at the mean of its parts, rounded down; unused entries stay."""
    shape = [book.entries.shape for book in books]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros(x, np.int64) for x in shape]
        count = [np.zeros(x[0], np.int64) for x in shape]
        for batch in batches:
            for _, parts, index, _ in _assigned(batch, books):
                for k, part in enumerate(parts):
                    order = np.argsort(index[k], kind="stable")
                    used, first = np.unique(index[k][order], return_index=True)
                    total[k][used] += np.add.reduceat(part[order], first)
                    count[k] += np.bincount(index[k], minlength=len(count[k]))
        for k in range(len(shape)):
            used = np.flatnonzero(count[k])
            yield pa.record_batch(
                {
                    "part": pa.array(np.full(len(used), k)), "entry": pa.array(used), "count": pa.array(count[k][used]),
                    "sums": pa.array(list(total[k][used]), pa.list_(pa.int64())),
                }
            )

    partial = rows.mapInArrow(sums, "part long, entry long, count long, sums array<long>")
    widest = max(x[1] for x in shape)
    means = partial.groupBy("part", "entry").agg(
        F.array(*(F.sum(F.get("sums", F.lit(k))) for k in range(widest))).alias("sums"), F.sum("count").alias("count")
    )
    entries = [book.entries.copy() for book in books]
    for row in means.collect():  # one row per entry, whatever the number of vectors
        entries[row.part][row.entry] = np.array(row.sums[: shape[row.part][1]]) // row["count"]
    return [Codebook(new, book.pivots) for new, book in zip(entries, books, strict=True)]


def compressed_vectors(
    vectors: DataFrame, *, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, pivots: int = 16
) -> tuple[DataFrame, list[Codebook]]:
    """One byte for each of `parts` parts of every vector (vec_id, embedding), and the codebooks.

    Components are multiplied by `scale` and rounded down first, to at most 2**24 either
    way. Codebooks start as the vectors with the smallest vec_ids and move `rounds` times.
    Returns all columns but embedding, and after them `code`, of one byte per part, and
    `error`, the squared distance to what the code stands for. If a column of such a name
    is there already, the new one gets an underscore in front. Without usable vectors
    there are no codebooks.

    Vectors take no part if they are NULL or empty, hold NULL or a value that isn't finite,
    or are not as long as the one with the smallest vec_id. A repeated row counts again.
    Where `parts` doesn't divide the length, parts differ by one component at most.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    code, error = free_name(vectors, "code"), free_name(vectors, "error")
    kept = [name for name in vectors.columns if name != "embedding"]
    usable = vectors.filter(is_whole("embedding") & (F.size("embedding") > 0)).select(
        F.struct(*(F.col(f"`{name}`") for name in kept)).alias("row"), scaled("embedding", scale).alias("whole")
    )
    first = usable.select("row.vec_id", "whole").orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).collect()
    if not first:
        none = (F.lit(None).cast("binary").alias(code), F.lit(None).cast("long").alias(error))
        return vectors.select(*(F.col(f"`{name}`") for name in kept), *none).limit(0), []
    width = len(first[0].whole)
    start = np.array([row.whole for row in first if len(row.whole) == width], np.int64).reshape(-1, width)
    books = [Codebook(part, spread_out(part, pivots)) for part in np.array_split(start, parts, axis=1)]
    widths = np.cumsum([0, *(book.entries.shape[1] for book in books)])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _matrix(batch.column("whole"), batch.num_rows, np.int64)
            away = np.column_stack(
                [distances(whole[:, a:b], book.pivots) for a, b, book in zip(widths[:-1], widths[1:], books, strict=True)]
            )
            yield batch.append_column("to_pivots", pa.array(list(away), pa.list_(pa.float64())))

    rows = usable.filter(F.size("whole") == width)
    schema = StructType([*rows.schema, StructField("to_pivots", ArrayType(DoubleType()))])
    rows = saved(rows.mapInArrow(measured, schema), "vector-parts")
    for _ in range(rounds):
        books = _moved(rows, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, _, index, square in _assigned(batch, books):
                codes = np.column_stack(index).astype(np.uint8)
                yield pa.record_batch(
                    {"row": some.column("row"), "code": pa.array([x.tobytes() for x in codes], pa.binary()),
                     "error": pa.array(sum(square))}
                )

    schema = StructType([rows.schema["row"], StructField("code", BinaryType()), StructField("error", LongType())])
    found = rows.mapInArrow(coded, schema)
    others = [F.col("row").getField(name).alias(name) for name in kept]
    return found.select(*others, F.col("code").alias(code), F.col("error").alias(error)), books
