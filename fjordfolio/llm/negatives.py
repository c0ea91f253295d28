"""Hard negatives: for every anchor and positive, rows of other labels that score nearly as high.

Scores are inner products, and only high ones matter. So each block of vectors is
searched like an inverted index that leaves dimensions out:

1. Dimensions are ordered by weight and cut into sections. A vector's last sections
   aren't listed if what they can add to any score, by the length of the vector in
   them, is small beside the threshold.
2. Partial scores add up over the lists. A pair goes on only if they reach the
   threshold together with the most that the rest can add; its score is then completed.
3. Anchors that have not found enough get a lower threshold and are searched again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.llm.codes import is_whole, scaled

SECTION = 8
#: What unlisted dimensions may add to a score, as a share of the threshold. More of it
#: shortens the lists but leaves more pairs to complete.
UNLISTED = 0.35
FOUND = "anchor_id long, place long, vec_id long, score long"


def _lengths_after(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Length of each vector from each of `cuts` on, and 0 at the end."""
    squares = np.cumsum((vectors.astype(float) ** 2)[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.column_stack([squares, np.zeros(len(vectors))])[:, cuts])


def pairs_above(queries: np.ndarray, vectors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Query row, vector row and inner product of all pairs that reach the query's `least`.

    Also returns how many pairs had to be completed.
    """
    width = vectors.shape[1]
    by_weight = np.argsort(-(vectors.astype(float) ** 2).sum(axis=0), kind="stable")
    queries, vectors = queries[:, by_weight], vectors[:, by_weight]
    cuts = np.append(np.arange(0, width, SECTION), width)
    asked, held = _lengths_after(queries, cuts), _lengths_after(vectors, cuts)
    # How many sections of each vector are listed: up to the first after which little can come.
    with np.errstate(divide="ignore", invalid="ignore"):
        most = np.where(least[:, None] > 0, asked / least[:, None], np.inf).max(axis=0)
        small = np.where(held > 0, held * most, 0) <= UNLISTED
    listed = small.argmax(axis=1)
    order = np.argsort(-listed, kind="stable")
    vectors, listed, held = vectors[order], listed[order], held[order]
    scores = np.zeros((len(queries), len(vectors)), vectors.dtype)
    for k in range(len(cuts) - 1):
        rows = np.searchsorted(-listed, -k, side="left")
        section = slice(cuts[k], cuts[k + 1])
        scores[:, :rows] += queries[:, section] @ vectors[:rows, section].T
    rest = asked[:, listed] * held[np.arange(len(listed)), listed]
    query, vector = np.nonzero(scores + rest * (1 + 1e-9) >= least[:, None])
    score, begin = scores[query, vector], cuts[listed[vector]]
    for cut in np.unique(begin[begin < width]).tolist():
        some = np.flatnonzero(begin == cut)
        score[some] += np.einsum("ij,ij->i", queries[query[some], cut:], vectors[vector[some], cut:])
    reached = score >= least[query]
    return query[reached], order[vector[reached]], score[reached].astype(np.int64), len(query)


def best_in_ranges(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray],
    low: np.ndarray, high: np.ndarray, k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The `k` best allowed vectors of each query in each of its score ranges.

    `low` and `high` have a row per query and a column per range; a range whose
    `high` is below its `low` is empty. Returns query row, range, vector row and score.
    """
    largest = [np.abs(x).max(initial=0) for x in (queries, vectors)]
    if float(largest[0]) * float(largest[1]) * vectors.shape[1] < 2**53:
        queries, vectors = queries.astype(float), vectors.astype(float)  # exact in floats, too, and faster
    reach = np.sqrt((queries.astype(float) ** 2).sum(axis=1)) * np.sqrt((vectors.astype(float) ** 2).sum(axis=1).max(initial=0)) + 1
    open_ = high >= low
    floor = np.where(open_, np.maximum(low, -reach[:, None]), np.inf).min(axis=1)
    top = np.where(open_, np.minimum(high, 0.5 * reach[:, None]), np.inf).min(axis=1)
    waiting, step, found = np.flatnonzero(open_.any(axis=1)), 0.1, []
    least = np.maximum(floor, top - step * np.abs(top))
    while len(waiting):
        query, vector, score, _ = pairs_above(queries[waiting], vectors, least[waiting])
        query = waiting[query]
        fits = allowed(query, vector)
        query, vector, score = query[fits], vector[fits], score[fits]
        full = np.ones(len(queries), bool)
        for place in range(low.shape[1]):
            within = score <= high[query, place]
            count = np.bincount(query[within], minlength=len(queries))
            full &= ~open_[:, place] | (count >= k) | (least <= np.maximum(low[:, place], -reach))
        for place in range(low.shape[1]):
            some = np.flatnonzero(full[query] & (score <= high[query, place]) & (score >= low[query, place]))
            some = some[np.lexsort((ids[vector[some]], -score[some], query[some]))]
            rank = np.arange(len(some)) - np.searchsorted(query[some], query[some])
            some = some[rank < k]
            found.append((query[some], np.full(len(some), place), vector[some], score[some]))
        waiting = waiting[~full[waiting]]
        step *= 2
        least[waiting] = np.maximum(floor[waiting], least[waiting] - step * reach[waiting])
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _searched(anchors: DataFrame, rows: DataFrame, search: Callable[..., tuple], blocks: tuple[int, int]) -> DataFrame:
    """Call `search` for every block of `anchors` with every block of `rows`."""
    block = lambda seed, count: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    asked = anchors.select("*", block(1, blocks[0]).alias("a"), every(blocks[1]).alias("b"))
    held = rows.select("*", block(2, blocks[1]).alias("b"), every(blocks[0]).alias("a"))

    def found(asking: pa.Table, there: pa.Table) -> pa.Table:
        if not asking.num_rows or not there.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "place", "vec_id", "score")})
        anchor, place, vector, score = search(asking, there)
        ids = [x.column("vec_id").to_numpy() for x in (asking, there)]
        return pa.table({"anchor_id": ids[0][anchor], "place": place, "vec_id": ids[1][vector], "score": score})

    keys = ("a", "b", "width")
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(found, FOUND)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    whole = table.column("whole").combine_chunks().flatten().to_numpy().astype(np.int64)
    return table.column("vec_id").to_numpy(), table.column("label").to_numpy(), whole.reshape(table.num_rows, -1)


def hard_negatives(
    vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    scale: int = 256, block_anchors: int = 1024, block_vectors: int = 16384,
) -> DataFrame:
    """Up to `negatives` hard negatives for each anchor (a row where `anchors` holds) and positive.

    `vectors` has vec_id, label and embedding. Components are multiplied by `scale` and
    rounded down, to at most 2**24 either way, so that scores are whole numbers. An anchor's
    positives are the `positives` other rows of its label with the highest scores. Negatives
    have another label, and `least` to `most` percent of the positive's score. Higher scores
    come first, then smaller vec_ids.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score. Rows with NULL for vec_id or label take no part, nor do vectors that are
    NULL, empty, or hold NULL or a value that isn't finite. Vectors of different lengths
    aren't compared. Of anchors that share a vec_id one counts; other repeated rows all do.
    Other columns are ignored. Every anchor meets every row once for positives and once for
    negatives, in blocks of the sizes given.
    """
    usable = vectors.filter(is_whole("embedding") & (F.size("embedding") > 0) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = usable.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled("embedding", scale).alias("whole"),
        F.size("embedding").alias("width"), anchors.alias("asks"),
    )
    count = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchor_blocks = count.asking // block_anchors + 1
    blocks = anchor_blocks, max(count["all"] // block_vectors + 1, tasks // anchor_blocks)
    asking = rows.filter("asks").groupBy(F.col("vec_id").alias("of")).agg(F.min(F.struct("label", "whole", "width")).alias("row"))
    asking = asking.select(F.col("of").alias("vec_id"), "row.*")
    rows = rows.drop("asks")

    def same_label(asked: pa.Table, held: pa.Table) -> tuple:
        (ids, labels, queries), (others, theirs, whole) = _columns(asked), _columns(held)
        order, mine, found = np.argsort(theirs, kind="stable"), np.argsort(labels, kind="stable"), []
        for label in np.intersect1d(labels, theirs):
            a = mine[slice(*np.searchsorted(labels[mine], [label, label + 1]))]
            b = order[slice(*np.searchsorted(theirs[order], [label, label + 1]))]
            ends = np.full((2, len(a), 1), np.inf)
            other = lambda query, vector, a=a, b=b: ids[a[query]] != others[b[vector]]
            query, place, vector, score = best_in_ranges(queries[a], whole[b], others[b], other, -ends[0], ends[1], positives)
            found.append((a[query], place, b[vector], score))
        if not found:
            return tuple(np.zeros(0, np.int64) for _ in range(4))
        return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))

    best = _best(_searched(asking, rows, same_label, blocks), positives)
    best = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    scores = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "positive_score"))), lambda x: x["positive_score"]).alias("scores")
    )

    def other_label(asked: pa.Table, held: pa.Table) -> tuple:
        (_, labels, queries), (others, theirs, whole) = _columns(asked), _columns(held)
        lists = asked.column("scores").combine_chunks()
        size = lists.value_lengths().to_numpy()
        row = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        low, high = np.full((2, len(size), positives), [[[1.0]], [[0.0]]])
        score = lists.flatten().to_numpy()
        low[row, place], high[row, place] = -(-least * score // 100), most * score // 100
        return best_in_ranges(queries, whole, others, lambda a, b: labels[a] != theirs[b], low, high, negatives)

    found = _best(_searched(asking.join(scores, "vec_id"), rows, other_label, blocks), negatives)
    return found.join(best, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
