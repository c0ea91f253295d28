"""Exact nearest vectors by inner product, pruned with segment statistics.

A vector is cut into equal segments. Over one segment the inner product of two
vectors is the product of their means, times its length, plus the product of
what deviates from the means; that is at most the product of the deviations'
lengths. Few numbers per vector thus bound every inner product, tighter with
more segments. Pairs that can't reach a query's best ones go, coarse to fine,
and only the rest are multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESOLUTIONS = (1, 8, 32)
FOUND = "query_id long, vec_id long, score long"


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and lengths of deviations by segment, so that their inner products bound the vectors'."""
    columns = []
    for part in np.array_split(vectors, segments, axis=1):
        mean = part.mean(axis=1, keepdims=True)
        columns += [mean[:, 0] * np.sqrt(part.shape[1]), np.sqrt(((part - mean) ** 2).sum(axis=1))]
    return np.column_stack(columns)


def best_pairs(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and inner product of all pairs that may be among a query's `k` best."""
    as_floats, floats = queries.astype(float), vectors.astype(float)
    if np.abs(as_floats).max(initial=0) * np.abs(floats).max(initial=0) * max(1, vectors.shape[1]) < 2**53:
        queries, vectors = as_floats, floats  # exact in floats, too, and faster
    alive = query_ids[:, None] != ids[None, :]
    if len(ids) > k + 1:
        for segments in RESOLUTIONS:
            if segments > max(1, vectors.shape[1]):
                break
            bound = _summary(as_floats, segments) @ _summary(floats, segments).T
            bound += 1 + 1e-9 * np.abs(bound)
            bound[~alive] = -np.inf
            likely = np.argpartition(-bound, k - 1, axis=1)[:, :k]
            row = np.repeat(np.arange(len(queries)), k)
            scores = np.einsum("ij,ij->i", queries[row], vectors[likely.ravel()]).reshape(-1, k).astype(float)
            # A pair that is out already says nothing about what is needed to be among the best.
            scores[~np.take_along_axis(alive, likely, axis=1)] = -np.inf
            alive &= bound >= scores.min(axis=1, keepdims=True)
    left = np.flatnonzero(alive.any(axis=0))
    scores, alive = queries @ vectors[left].T, alive[:, left]
    if len(left) > k:
        least = np.partition(np.where(alive, scores, np.iinfo(np.int64).min), -k, axis=1)[:, -k]
        alive &= scores >= least[:, None]
    query, vector = np.nonzero(alive)
    score, vector = scores[query, vector].astype(np.int64), left[vector]
    order = np.lexsort((ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], vector[rank < k], score[rank < k]


def nearest(
    vectors: DataFrame, queries: Column, *, k: int = 5, scale: int = 256, block_queries: int = 2048, block_vectors: int = 16384
) -> DataFrame:
    """The `k` other vectors with the largest inner product, for every row where `queries` holds.

    `vectors` has vec_id and embedding. Components are multiplied by `scale` and
    rounded down first, so that scores are whole numbers. Returns query_id, rank
    from 1, vec_id and score; equal scores rank by vec_id. Vectors that are NULL,
    or hold NULL or a value that isn't finite, take no part. Vectors of different
    lengths aren't compared. Every query meets every vector, in blocks of the
    sizes given. Other columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.filter(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull())
    rows = usable.select("vec_id", queries.alias("asks"), whole.alias("parts"), F.size("embedding").alias("width"))
    count = rows.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    query_blocks = count.asking // block_queries + 1
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    vector_blocks = max(count["all"] // block_vectors + 1, tasks // query_blocks)

    block = lambda seed, blocks: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    asked = rows.filter("asks").select("vec_id", "parts", "width", block(1, query_blocks).alias("q"), every(vector_blocks).alias("v"))
    held = rows.select("vec_id", "parts", "width", block(2, vector_blocks).alias("v"), every(query_blocks).alias("q"))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.combine_chunks()
        parts = table.column("parts").combine_chunks().flatten().to_numpy()
        return table.column("vec_id").to_numpy(), parts.reshape(table.num_rows, -1)

    def search(asking: pa.Table, there: pa.Table) -> pa.Table:
        if not asking.num_rows or not there.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        query_ids, wanted = matrix(asking)
        ids, found = matrix(there)
        query, vector, score = best_pairs(query_ids, wanted, ids, found, k)
        return pa.table({"query_id": query_ids[query], "vec_id": ids[vector], "score": score})

    keys = ("q", "v", "width")
    pairs = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
