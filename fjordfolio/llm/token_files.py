"""Token files: every document's ids, compressed one by one with a shared dictionary.

A token file folder holds two Parquet tables. `dictionary` has one row: the
zstandard dictionary and its hash. `blocks` has runs of documents in doc_id
order. A block holds one zstandard frame per document, back to back, and an
index: the documents' ids, where each frame ends, and how many tokens each has.
A reader of one short document finds its block by first_id and last_id and
decompresses a single frame.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordfolio.llm import tokens, words

BLOCKS = (
    "part long, before long, first_id long, last_id long, dictionary string, "
    "doc_id array<long>, frame_end array<long>, n_tokens array<long>, frames binary"
)
BLOCK_BYTES = 1 << 20
LEVEL = 3


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of at most `size` bytes; empty where the samples are too few to train one."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _encoded(tokenizer: str, end_id: int, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's id and token ids as little-endian 32-bit numbers, `end_id` last."""
    for rows in words.chunks(batch, "text"):
        ids, first = tokens.encoder(tokenizer).encode(rows.column("text"))
        ids = np.insert(ids, first[1:], end_id).astype("<u4", copy=False)
        first = first + np.arange(len(first))
        for k, doc_id in enumerate(rows.column("doc_id").to_pylist()):
            yield doc_id, ids[first[k] : first[k + 1]]


def write_token_files(
    documents: DataFrame,
    path: str,
    *,
    tokenizer: str | None = None,
    end_id: int = 1,
    sample_documents: int = 1000,
    sample_bytes: int = 1 << 14,
    dictionary_bytes: int = 1 << 16,
) -> None:
    """Write the ids of every whole text of `documents` (doc_id, text) to a new folder `path`.

    `tokenizer` is the path of a tokenizers file. NULL and empty texts become
    `end_id` alone. The compression dictionary is trained on the first
    `sample_bytes` of the ids of `sample_documents` documents, picked by a hash
    of doc_id; the sample decides only how small the files get. Other columns
    are ignored. An empty table gives a folder whose tables are empty.
    """
    content = tokens.tokenizer_json(tokenizer or tokens.default_tokenizer())
    documents = documents.select("doc_id", "text")
    spark = documents.sparkSession

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [ids.tobytes()[:sample_bytes] for _, ids in _encoded(content, end_id, batch)]
            yield pa.record_batch({"ids": pa.array(cut, pa.binary())})

    picked = documents.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    dictionary = train_dictionary(
        [bytes(row.ids) for row in picked.mapInArrow(samples, "ids binary").collect()], dictionary_bytes
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").write.parquet(
        f"{path}/dictionary"
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=LEVEL, **_codec(dictionary)).compress
        part, before, counted, size = None, 0, 0, 0
        doc_ids: list[int] = []
        ends: list[int] = []
        counts: list[int] = []
        frames: list[bytes] = []

        def block() -> pa.RecordBatch:
            row = {
                "part": part, "before": before, "first_id": doc_ids[0], "last_id": doc_ids[-1],
                "dictionary": digest, "doc_id": doc_ids, "frame_end": ends, "n_tokens": counts,
                "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)

        for batch in batches:
            for doc_id, ids in _encoded(content, end_id, batch):
                part = doc_id if part is None else part
                frame = compress(ids.tobytes())
                size += len(frame)
                counted += len(ids)
                doc_ids.append(doc_id)
                ends.append(size)
                counts.append(len(ids))
                frames.append(frame)
                if size >= BLOCK_BYTES:
                    yield block()
                    before, size = counted, 0
                    doc_ids, ends, counts, frames = [], [], [], []
        if doc_ids:
            yield block()

    ordered = documents.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(f"{path}/blocks")


_BLOCK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("part", "before", "first_id", "last_id")]
    + [("dictionary", pa.string())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_id", "frame_end", "n_tokens")]
    + [("frames", pa.binary())]
)


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    row = spark.read.parquet(f"{path}/dictionary").first()
    if hashlib.sha256(bytes(row.dictionary)).hexdigest() != row.hash:
        raise ValueError(f"the dictionary in {path} is damaged")
    return row.hash, bytes(row.dictionary)


def document_tokens(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """One document's ids, from the one block that holds it; None if there is no such document."""
    _, dictionary = _dictionary(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    row = blocks.filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).first()
    if row is None or doc_id not in row.doc_id:
        return None
    k = row.doc_id.index(doc_id)
    frame = bytes(row.frames)[row.frame_end[k - 1] if k else 0 : row.frame_end[k]]
    ids = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress(frame)
    return np.frombuffer(ids, "<u4").tolist()


def read_token_files(spark: SparkSession, path: str, *, with_ids: bool = True) -> DataFrame:
    """Every document of a token file folder: doc_id, start, n_tokens, ids_crc32 and, if asked for, ids.

    `start` counts the ids of all documents before it, `ids` are the document's
    little-endian 32-bit ids and `ids_crc32` their checksum. Each block must
    name the folder's dictionary, or reading fails.
    """
    digest, dictionary = _dictionary(spark, path)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    # One row per written partition, so that the running total over them is small.
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    starts = parts.select(
        F.col("part").alias("of_part"),
        F.expr("coalesce(sum(n) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)").alias("so_far"),
    )
    placed = blocks.join(F.broadcast(starts), F.col("part") == F.col("of_part")).select(
        (F.col("so_far") + F.col("before")).alias("start"), "dictionary", "doc_id", "frame_end", "n_tokens", "frames"
    )

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor(**_codec(dictionary)).decompress
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary"] != digest:
                    raise ValueError(f"a block of {path} was written with another dictionary")
                begins = [0, *block["frame_end"][:-1]]
                frames = memoryview(block["frames"])
                ids = [decompress(frames[a:b]) for a, b in zip(begins, block["frame_end"], strict=True)]
                count = np.array([len(x) // 4 for x in ids], np.int64)
                if count.tolist() != block["n_tokens"]:
                    raise ValueError(f"a block of {path} doesn't hold the tokens its index names")
                rows = {
                    "doc_id": pa.array(block["doc_id"], pa.int64()),
                    "start": pa.array(block["start"] + np.cumsum(count) - count),
                    "n_tokens": pa.array(count),
                    "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                }
                yield pa.record_batch(rows | {"ids": pa.array(ids, pa.binary())} if with_ids else rows)

    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return placed.mapInArrow(decoded, columns + ", ids binary" * with_ids)
