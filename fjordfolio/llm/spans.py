"""Substring dedup by bytes: find every long run of bytes that also stands elsewhere.

Equal strings of `size` bytes hold the same shorter strings, so they agree on
which of these has the smallest hash, their anchor. Neighbouring starts with one
anchor form a stretch, about one for every 80 bytes of text. Then:

1. Stretches are counted by anchor and content. Equal ones repeat as a whole, and
   an anchor that stands only once holds nothing that repeats.
2. Where one anchor has several contents, each of them goes once into a bucket of
   such stretches. The bucket sorts all suffixes in two stages, and common prefixes
   of neighbours show which strings repeat.
3. An anchor with very many contents, as around a line that most documents share,
   would overfill its bucket. Its strings are counted one by one instead, by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fjordfolio.llm import words as w
from fjordfolio.llm.repeats import free_name
from fjordfolio.llm.storage import saved
from fjordfolio.llm.suffixes import repeated_starts

#: Starts looked at together; bounds the memory for long texts.
STEP = 1 << 19
#: Groups that are joined apart from the others, at most.
MOST_HEAVY = 5000
PLACE = "start long, starts long"
_MULTIPLIER = 0x9E3779B97F4A7C15


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier, and of its inverse, modulo 2**64."""
    up, down = (np.full(count, x, np.uint64) for x in (_MULTIPLIER, pow(_MULTIPLIER, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums of scrambled eight-byte words, so that two of them give the hash of any run of bytes."""
    eights = np.ndarray((len(data) - 7,), np.uint64, np.ascontiguousarray(data), strides=(1,))
    up, _ = _powers(1 << (len(data) - 1).bit_length())
    sums = np.zeros(len(eights) + 1, np.uint64)
    np.cumsum(w.mixed(eights + np.uint64(1)) * up[: len(eights)], out=sums[1:])
    return sums


def _hashes(sums: np.ndarray, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
    """Hashes of the bytes from `start` to seven bytes after `stop`."""
    _, down = _powers(1 << (len(sums) + 6).bit_length())
    return (sums[stop] - sums[start]) * (down[: len(sums)][start])


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of `size` bytes with one anchor, none across two texts.

    Returns the first start of each run in `data`, the number of starts, the hash
    of the anchor, and the hash of all bytes that these strings cover.
    """
    length = np.diff(offsets)
    inside = np.maximum(length - size + 1, 0)
    open_ = np.repeat(np.tile([True, False], len(length)), np.column_stack([inside, length - inside]).ravel())
    gram = max(8, size // 5)
    grams = size - gram + 1
    found = []
    for begin in range(0, len(data) - size + 1, STEP):
        piece = data[begin : begin + STEP + size - 1]
        at = np.flatnonzero(open_[begin : begin + len(piece) - size + 1])
        if not len(at):
            continue
        sums = _sums(piece)
        count = len(piece) - gram + 1
        hashes = _hashes(sums, slice(0, count), slice(gram - 7, gram - 7 + count))
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        # The upper half is the hash, the lower one the place, so that the first of equal ones is the least.
        least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(count, dtype=np.uint64)
        span = 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        total = len(piece) - size + 1
        least = np.minimum(least[:total], least[grams - span : grams - span + total])
        anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)]))
        starts = np.diff(first, append=len(at))
        start = at[first]
        content = w.mixed(_hashes(sums, start, start + starts + size - 8))
        found.append((start + begin, starts, hashes[anchor[first]].view(np.int64), content.view(np.int64)))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _matched(rows: DataFrame, groups: DataFrame, keys: list[str], weight: str, total: int) -> DataFrame:
    """Inner join of `rows` with one row per group, where `weight` of all `total` rows are in a group.

    At most MOST_HEAVY groups can have more than their share, so these are
    broadcast, and no task gets all rows of a large group.
    """
    heavy = F.broadcast(groups.filter(F.col(weight) * MOST_HEAVY > total).withColumn("heavy", F.lit(True)))
    marked = rows.join(heavy, keys, "left")
    light = marked.filter("heavy is null").select(*rows.columns).join(groups.filter(F.col(weight) * MOST_HEAVY <= total), keys)
    return marked.filter("heavy").drop("heavy").unionByName(light)


def repeated_spans(documents: DataFrame, *, size: int = 200, most_contents: int = 2000, bucket_stretches: int = 8000) -> DataFrame:
    """`documents` (doc_id, text) with the bytes that also stand elsewhere, as column `spans`.

    A byte counts if it lies in a string of `size` bytes (8 at least) that also
    starts at any other place, in the same document or another; texts are UTF-8.
    `spans` is an array of (start, length) in ascending order, neither touching nor
    overlapping. It is NULL if nothing repeats, as for NULL, empty and short texts.
    A repeated row is a copy like any other. All other columns stay.

    A bucket sorts about `bucket_stretches` of 80 starts each at once, and an anchor
    with over `most_contents` different ones has its strings counted singly.
    """
    if size < 8:
        raise ValueError("size must be 8 at least")
    spark = documents.sparkSession
    # Rows are told apart by text, too, in case two share a doc_id.
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64("text").alias("kind"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                data, offsets = w.text_bytes(rows.column("text"))
                start, starts, anchor, content = stretches(data, offsets, size)
                row = np.searchsorted(offsets, start, side="right") - 1
                yield pa.record_batch(
                    {
                        "doc": rows.column("doc").take(pa.array(row)), "kind": rows.column("kind").take(pa.array(row)),
                        "anchor": pa.array(anchor), "content": pa.array(content),
                        "start": pa.array(start - offsets[row]), "starts": pa.array(starts),
                    }
                )

    found = saved(texts.mapInArrow(cut, f"doc long, kind long, anchor long, content long, {PLACE}"), "stretches")
    total = found.count()
    anchors = found.groupBy("anchor").agg(F.count("*").alias("all")).filter("all > 1")
    shared = saved(_matched(found, anchors, ["anchor"], "all", total).drop("all"), "shared-stretches")
    # All four come from one and the same row.
    one = [F.first(name).alias(name) for name in ("doc", "kind", "start", "starts")]
    contents = saved(shared.groupBy("anchor", "content").agg(F.count("*").alias("copies"), *one), "stretch-contents")
    settled = _matched(
        shared, contents.filter("copies > 1").select("anchor", "content", "copies"), ["anchor", "content"], "copies", total
    )
    several = contents.groupBy("anchor").agg(F.count("*").alias("contents")).filter("contents > 1")
    unsettled = _matched(contents, several, ["anchor"], "contents", total)

    buckets = total // bucket_stretches + 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    few = unsettled.filter(F.col("contents") <= most_contents)
    few = few.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, place in _places(batch):
                data, offsets = w.text_bytes(rows.column("text"))
                whole, begin = data.tobytes(), offsets[place["row"]] + place["start"]
                ends = begin + place["starts"] + size - 1
                yield pa.record_batch(
                    {
                        "bucket": pa.array(place["bucket"]), "copies": pa.array(place["copies"]),
                        "doc": rows.column("doc").take(pa.array(place["row"])),
                        "kind": rows.column("kind").take(pa.array(place["row"])),
                        "start": pa.array(place["start"]), "starts": pa.array(place["starts"]),
                        "bytes": pa.array([whole[a:b] for a, b in zip(begin.tolist(), ends.tolist(), strict=True)], pa.binary()),
                    }
                )

    def compare(table: pa.Table) -> pa.Table:
        strings = table.column("bytes").to_pylist()
        text = np.frombuffer(b"".join(strings), np.uint8)
        starts, start = table.column("starts").to_numpy(), table.column("start").to_numpy()
        begin = np.cumsum([0, *map(len, strings)])[:-1]
        row = np.repeat(np.arange(len(starts)), starts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
        wanted = np.zeros(len(text), bool)
        wanted[begin[row] + place] = True
        # A content with copies repeats anyway; it is here for the others to be compared with.
        new = repeated_starts(text, wanted, size)[begin[row] + place] & (table.column("copies").to_numpy() == 1)[row]
        row, place = row[new], place[new]
        first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])[: len(row)])
        return pa.table(
            {
                "doc": table.column("doc").take(pa.array(row[first])), "kind": table.column("kind").take(pa.array(row[first])),
                "start": pa.array(start[row[first]] + place[first]), "starts": pa.array(np.diff(first, append=len(row))),
            }
        )

    cuts = _with_lists(texts, few, ["start", "starts", "copies", "bucket"]).mapInArrow(
        pieces, f"bucket long, copies long, doc long, kind long, {PLACE}, bytes binary"
    )
    compared = cuts.groupBy("bucket").applyInArrow(compare, f"doc long, kind long, {PLACE}")

    def singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, place in _places(batch):
                data, offsets = w.text_bytes(rows.column("text"))
                begin = offsets[place["row"]] + place["start"]
                for a in range(0, len(begin), STEP // size):
                    some = slice(a, a + STEP // size)
                    starts = place["starts"][some]
                    part = np.repeat(np.arange(a, a + len(starts)), starts)
                    shift = np.arange(len(part)) - np.repeat(np.cumsum(starts) - starts, starts)
                    contents = [
                        w.mixed(_hashes(_sums(data[x : x + n + size - 1]), slice(0, n), slice(size - 7, size - 7 + n)))
                        for x, n in zip(begin[some].tolist(), starts.tolist(), strict=True)
                    ]
                    row = pa.array(place["row"][part])
                    yield pa.record_batch(
                        {
                            "doc": rows.column("doc").take(row), "kind": rows.column("kind").take(row),
                            "anchor": pa.array(place["anchor"][part]), "content": pa.array(np.concatenate(contents).view(np.int64)),
                            "start": pa.array(place["start"][part] + shift), "starts": pa.array(np.ones(len(part), np.int64)),
                            "copies": pa.array(place["copies"][part]),
                        }
                    )

    many = _with_lists(
        texts, unsettled.filter(F.col("contents") > most_contents), ["start", "starts", "copies", "anchor"]
    )
    strings = many.mapInArrow(singly, f"doc long, kind long, anchor long, content long, {PLACE}, copies long")
    again = strings.groupBy("anchor", "content").agg(F.sum("copies").alias("all")).filter("all > 1")
    counted = _matched(strings.filter("copies = 1").drop("copies"), again, ["anchor", "content"], "all", total * size)

    place = ["doc", "kind", "start", "starts"]
    places = settled.select(*place).union(compared).union(counted.select(*place))
    key, kind, spans = (free_name(documents, name) for name in ("_doc", "_kind", "spans"))
    joined = _merged(places, size).select(F.col("doc").alias(key), F.col("kind").alias(kind), F.col("spans").alias(spans))
    same = documents["doc_id"].cast("long").eqNullSafe(joined[key]) & (F.xxhash64(documents["text"]) == joined[kind])
    return documents.join(joined, same, "left").drop(key, kind)


def _with_lists(texts: DataFrame, places: DataFrame, fields: list[str]) -> DataFrame:
    """Each text that has `places`, with these as a list."""
    lists = places.groupBy(F.col("doc").alias("_doc"), F.col("kind").alias("_kind")).agg(
        F.collect_list(F.struct(*fields)).alias("places")
    )
    same = texts["doc"].eqNullSafe(lists["_doc"]) & (texts["kind"] == lists["_kind"])
    return texts.join(lists, same).select("doc", "kind", "text", "places")


def _places(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, dict[str, np.ndarray]]]:
    """Runs of rows of a few megabytes, with the fields of all their places and the row of each."""
    for rows in w.chunks(batch, "text"):
        lists = rows.column("places")
        flat = lists.flatten()
        fields = {flat.type.field(k).name: flat.field(k).to_numpy() for k in range(flat.type.num_fields)}
        yield rows, fields | {"row": np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())}


def _merged(places: DataFrame, size: int) -> DataFrame:
    """One row per text with its spans, where places overlap or touch merged into one."""
    order = Window.partitionBy("doc", "kind").orderBy("start")
    stop = F.col("start") + F.col("starts") + (size - 1)
    rows = places.select("doc", "kind", "start", stop.alias("stop"))
    reached = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
    spans = rows.withColumn("span", F.sum("new").over(order)).groupBy("doc", "kind", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    span = F.struct("start", (F.col("stop") - F.col("start")).alias("length"))
    return spans.groupBy("doc", "kind").agg(F.array_sort(F.collect_list(span)).alias("spans"))


def _kept(text: bytes, spans: list[dict] | None) -> bytes:
    """`text` without its `spans`."""
    stops = [0, *(span["start"] + span["length"] for span in spans or [])]
    starts = [*(span["start"] for span in spans or []), len(text)]
    return b"".join(text[a:b] for a, b in zip(stops, starts, strict=True))


def spans_report(documents: DataFrame, *, size: int = 200) -> DataFrame:
    """What dropping all repeated bytes would leave of each document (doc_id, text).

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256, of the bytes left,
    which may begin or end inside a character. NULL texts have no bytes. Other
    columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                texts = [(text or "").encode() for text in rows.column("text").to_pylist()]
                spans = rows.column("spans").to_pylist()
                left = [_kept(*pair) for pair in zip(texts, spans, strict=True)]
                count = lambda values: pa.array(values, pa.int64())
                yield pa.record_batch(
                    {
                        "doc_id": rows.column("doc_id").cast(pa.int64()), "n_bytes": count([len(x) for x in texts]),
                        "n_removed": count([len(x) - len(y) for x, y in zip(texts, left, strict=True)]),
                        "n_spans": count([len(x or []) for x in spans]),
                        "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in left], pa.string()),
                    }
                )

    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return repeated_spans(documents.select("doc_id", "text"), size=size).mapInArrow(report, columns)


def without_spans(documents: DataFrame, *, size: int = 200) -> DataFrame:
    """`documents` with all their columns and rows, less the bytes that also stand elsewhere.

    A character that lies only partly in a repeated run stays.
    """
    found = repeated_spans(documents, size=size)
    spans = found.columns[-1]
    at, columns = documents.columns.index("text"), documents.columns

    def clean(text: str | None, own: list[dict] | None) -> str | None:
        if text is None or not own:
            return text
        data, whole = text.encode(), []
        for span in own:
            start, stop = span["start"], span["start"] + span["length"]
            while start < stop and data[start] & 0xC0 == 0x80:
                start += 1
            while stop > start and stop < len(data) and data[stop] & 0xC0 == 0x80:
                stop -= 1
            whole.append({"start": start, "length": stop - start})
        return _kept(data, whole).decode()

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                pairs = zip(rows.column("text").to_pylist(), rows.column(spans).to_pylist(), strict=True)
                field = rows.schema.field(at)
                yield rows.select(columns).set_column(at, field, pa.array([clean(*pair) for pair in pairs], field.type))

    return found.mapInArrow(cleaned, documents.schema)
