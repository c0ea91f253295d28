"""Near-duplicate documents by ProbMinHash.

1. Every distinct shingle of a text, weighted by how often it occurs, sends out
   arrivals at exponential intervals, at a rate of its weight. Each arrival
   falls on a random part of the signature, and a part keeps the shingle that
   came first. Two texts agree in a part with the probability Jaccard
   similarity of their weighted shingles. A shingle stops once it is later
   than every part's first arrival. A second signature gives all shingles the
   same weight, as a repeated line would else keep texts apart whose shingle
   sets are alike.
2. Parts of both are hashed in bands. Texts that share a band are compared with the
   text of it that shares most bands with others, so that a group of copies
   costs one comparison per copy and band at most.
3. Compared texts are linked if their shingle sets' Jaccard similarity is high
   enough. Linked texts, and whatever they are linked to, are one class.
4. Texts that share a band with a text of another class may still be linked to
   it. Two linked texts have one of their rarest shingles in common, if both
   leave out fewer than the similarity allows. So texts of different classes are
   compared where they share such a shingle. Only linked texts without a common
   band can be missed, about 1 in 10,000 at a similarity of exactly 0.8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordfolio.llm import words as w
from fjordfolio.llm.graph import connected
from fjordfolio.llm.storage import saved


def shingles(words: w.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every run of `size` words; a shorter text is one shingle."""
    at, hashes = w.windows(words, size)
    texts = [words.text_of_word[at]]
    found = [hashes]
    for length in range(1, size):
        short = np.flatnonzero(words.count == length)
        rolled = np.full(len(short), length, np.uint64)
        for k in range(length):
            rolled = w.mixed(rolled + words.hash[words.first[short] + k])
        texts.append(short)
        found.append(rolled)
    return np.concatenate(texts), np.concatenate(found)


def _distinct(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's distinct shingles, and how often each occurs in it."""
    seeds = w.mixed(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, one, times = np.unique(seeds, return_index=True, return_counts=True)
    return texts[one], hashes[one], times


def signatures(texts: np.ndarray, hashes: np.ndarray, count: int, parts: int) -> np.ndarray:
    """For each of `count` texts the shingle that comes first in each part; 0 for texts without any."""
    texts, hashes, times = _distinct(texts, hashes)
    return _first_arrivals(texts, hashes, 1 + np.log(times), count, parts)


def signatures_both_ways(texts: np.ndarray, hashes: np.ndarray, count: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """`signatures`, and the same with equal weights; they differ only for texts that repeat a shingle."""
    texts, hashes, times = _distinct(texts, hashes)
    weighted = _first_arrivals(texts, hashes, 1 + np.log(times), count, parts)
    repeats = np.bincount(texts[times > 1], minlength=count) > 0
    on = repeats[texts]
    equal = _first_arrivals(texts[on], hashes[on], np.ones(on.sum()), count, parts)
    return weighted, np.where(repeats[:, None], equal, weighted)


def _first_arrivals(texts: np.ndarray, hashes: np.ndarray, weights: np.ndarray, count: int, parts: int) -> np.ndarray:
    pace = 1 / weights
    came = np.zeros(len(texts))
    first = np.full(count * parts, np.inf)
    chosen = np.zeros(count * parts, np.uint64)
    arrivals = hashes.copy()
    while len(texts):
        arrivals += np.uint64(0xD1B54A32D192ED03)
        drawn = w.mixed(arrivals)
        came -= np.log(((drawn >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) * pace
        part = texts * parts + ((drawn & np.uint64(2047)) * np.uint64(parts) >> np.uint64(11)).astype(np.int64)
        np.minimum.at(first, part, came)
        won = came == first[part]
        chosen[part[won]] = hashes[won]
        on = came < first.reshape(count, parts).max(axis=1)[texts]
        texts, hashes, arrivals, pace, came = texts[on], hashes[on], arrivals[on], pace[on], came[on]
    return chosen.reshape(count, parts)


def _signed(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """doc_id, a key that texts with the same words share, and hashes of bands; texts without words are left out.

    A band has one hash, or two if the text's two signatures differ in it.
    """

    def hashed(signed: np.ndarray) -> np.ndarray:
        signed = signed.reshape(len(signed), bands, rows)
        hashes = np.arange(bands, dtype=np.uint64)[None, :].repeat(len(signed), 0)
        for k in range(rows):
            hashes = w.mixed(hashes + signed[:, :, k])
        return hashes

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in w.chunks(batch, "text"):
                words = w.split(part.column("text"), w.FOLDED_WORDS)
                some = np.flatnonzero(words.count)
                both = signatures_both_ways(*shingles(words, size), part.num_rows, bands * rows)
                weighted, equal = (hashed(signed[some]) for signed in both)
                hashes = np.hstack([weighted, equal])
                kept = np.hstack([np.ones_like(weighted, bool), weighted != equal])
                cuts = words.first.tolist()
                keys = [hashlib.blake2b(words.hash[cuts[k] : cuts[k + 1]].tobytes(), digest_size=16).digest() for k in some]
                ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": part.column("doc_id").cast(pa.int64()).take(pa.array(some)),
                        "key": pa.array(keys, pa.binary()),
                        "bands": pa.ListArray.from_arrays(ends, pa.array(hashes[kept].view(np.int64))),
                    }
                )

    return documents.mapInArrow(sign, "doc_id long, key binary, bands array<long>")


def _shared_bands(signed: DataFrame) -> DataFrame:
    """A row for each text and band that it shares with another one; n texts share it."""
    slots = signed.select("doc_id", F.explode("bands").alias("slot"))
    sizes = slots.groupBy(F.col("slot").alias("of")).agg(F.count("*").alias("n")).filter("n > 1")
    shared = slots.join(sizes, F.col("slot") == F.col("of"))
    return saved(shared.select("doc_id", "slot", "n"), "bands")


def _with_central(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of each text with the most connected one of every band it shares."""
    weight = shared.groupBy(F.col("doc_id").alias("of")).agg(F.sum("n").alias("weight"))
    weighed = shared.join(weight, F.col("doc_id") == F.col("of")).select("doc_id", "slot", "weight")
    central = weighed.groupBy(F.col("slot").alias("of")).agg(
        F.max(F.struct("weight", (-F.col("doc_id")).alias("minus"))).alias("top")
    )
    pairs = shared.join(central, F.col("slot") == F.col("of")).select(
        F.col("doc_id").alias("a"), (-F.col("top.minus")).alias("b")
    )
    return _in_order(pairs.filter("a <> b"))


def _in_order(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _unsettled(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts that share a band with a text of another group, each with its group's root."""
    placed = shared.join(groups, F.col("doc_id") == F.col("node"), "left")
    placed = placed.select("doc_id", "slot", F.coalesce("root", "doc_id").alias("root"))
    split = placed.groupBy(F.col("slot").alias("of")).agg(F.min("root").alias("low"), F.max("root").alias("high"))
    split = split.filter("low <> high").select("of")
    return placed.join(split, F.col("slot") == F.col("of"), "left_semi").select("doc_id", "root").distinct()


def _rarest(texts: DataFrame, size: int, least: float) -> DataFrame:
    """The rarest shingles of each text (doc_id, root, text), as many as leave less than `least` of its shingles out.

    Shingles are counted together with others of the same 20 bits, so the
    counts that every task gets take a megabyte at any size of the input. They
    only have to put all texts' shingles in one order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 20, np.int64)
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                _, hashes = shingles(w.split(rows.column("text"), w.FOLDED_WORDS), size)
                total += np.bincount((hashes >> np.uint64(44)).astype(np.int64), minlength=1 << 20)
        some = np.flatnonzero(total)
        yield pa.record_batch({"bits": pa.array(some), "n": pa.array(total[some])})

    counts = texts.mapInArrow(count, "bits long, n long").groupBy("bits").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(1 << 20, np.uint8)
    often[counts["bits"].to_numpy()] = np.log2(counts["n"].to_numpy()) * 4

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text"):
                at, hashes = shingles(w.split(rows.column("text"), w.FOLDED_WORDS), size)
                order = np.lexsort((hashes, often[hashes >> np.uint64(44)], at))
                at, hashes = at[order], hashes[order]
                new = np.ones(len(at), bool)
                new[1:] = (at[1:] != at[:-1]) | (hashes[1:] != hashes[:-1])
                at, hashes = at[new], hashes[new]
                sizes = np.bincount(at, minlength=rows.num_rows)
                place = np.arange(len(at)) - (np.cumsum(sizes) - sizes)[at]
                rare = place <= (sizes - np.ceil(least * sizes - 1e-9))[at]
                picked = rows.select(["doc_id", "root"]).take(pa.array(at[rare]))
                yield pa.record_batch(
                    {
                        "doc_id": picked.column("doc_id"),
                        "root": picked.column("root"),
                        "shingles": pa.array(sizes[at[rare]]),
                        "shingle": pa.array(hashes[rare].view(np.int64)),
                        "place": pa.array(place[rare]),
                    }
                )

    return texts.mapInArrow(pick, "doc_id long, root long, shingles long, shingle long, place long")


def _across_groups(rarest: DataFrame, least: float) -> DataFrame:
    """Pairs of texts of different groups whose rarest shingles allow a link.

    Linked texts have a number of shingles in common that follows from their
    sizes. The rarest of these has all others after it in both texts, so its
    place is early in both. Edits of one text differ in their rarest shingles
    and make no pairs, unless they share the edits.
    """
    split = rarest.groupBy(F.col("shingle").alias("of")).agg(F.min("root").alias("low"), F.max("root").alias("high"))
    split = split.filter("low <> high").select("of")
    rarest = saved(rarest.join(split, F.col("shingle") == F.col("of"), "left_semi"), "rare-shingles")
    shorter = rarest.filter(F.col("place") <= F.col("shingles") - F.ceil(2 * least / (1 + least) * F.col("shingles") - 1e-9))
    longer = rarest.select(*(F.col(name).alias(f"{name}_b") for name in rarest.columns))
    common = F.ceil(least / (1 + least) * (F.col("shingles") + F.col("shingles_b")) - 1e-9)
    pairs = shorter.join(
        longer,
        (F.col("shingle") == F.col("shingle_b"))
        & (F.col("root") != F.col("root_b"))
        & (F.col("shingles") <= F.col("shingles_b"))
        & (F.col("place") <= F.col("shingles") - common)
        & (F.col("place_b") <= F.col("shingles_b") - common),
    )
    return _in_order(pairs.select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")))


def _groups(documents: DataFrame, signed: DataFrame, size: int, least: float) -> DataFrame:
    """The group (node, root) of every text that is linked to another."""
    shared = _shared_bands(signed)
    compared = saved(_with_central(shared), "compared")
    groups = saved(connected(_alike(documents, compared, size, least)), "groups")
    open_texts = _unsettled(shared, groups).withColumnRenamed("doc_id", "of")
    texts = saved(documents.join(open_texts, F.col("doc_id") == F.col("of")).select("doc_id", "root", "text"), "unsettled")
    pairs = _across_groups(_rarest(texts, size, least), least).join(compared, ["a", "b"], "left_anti")
    links = _alike(documents, pairs, size, least)
    return connected(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))


def _alike(documents: DataFrame, pairs: DataFrame, size: int, least: float) -> DataFrame:
    """The `pairs` whose texts' shingle sets have a Jaccard similarity of at least `least`."""

    def sets(texts: pa.Array) -> list[np.ndarray]:
        at, hashes = shingles(w.split(texts, w.FOLDED_WORDS), size)
        order = np.argsort(at, kind="stable")
        return np.split(hashes[order], np.searchsorted(at[order], np.arange(1, len(texts))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in w.chunks(batch, "text_a"):
                linked = []
                for one, other in zip(sets(rows.column("text_a")), sets(rows.column("text_b")), strict=True):
                    one, other = np.unique(one), np.unique(other)
                    both = len(np.intersect1d(one, other, assume_unique=True))
                    linked.append(both >= least * (len(one) + len(other) - both) - 1e-9)
                yield rows.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    first = documents.select(F.col("doc_id").alias("of_a"), F.col("text").alias("text_a"))
    second = documents.select(F.col("doc_id").alias("of_b"), F.col("text").alias("text_b"))
    texts = pairs.join(first, F.col("a") == F.col("of_a")).join(second, F.col("b") == F.col("of_b"))
    return texts.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def duplicate_classes(
    documents: DataFrame, *, size: int = 5, least: float = 0.8, bands: int = 24, rows: int = 5
) -> DataFrame:
    """The near-duplicate class of every document (doc_id, text).

    Words are lower-cased runs of letters and digits, shingles `size` of them.
    Texts with a similarity of `least` share a band in all but about one of
    10,000 cases with the given `bands` of `rows` parts, however often their
    shingles occur. Returns doc_id,
    class_id, the smallest doc_id of the class, and text_id, the smallest one
    with exactly the same words. Documents without words, NULL texts among
    them, are classes of their own. Texts of under `size` words are duplicates
    only if they have the same words. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = saved(_signed(documents, size, bands, rows), "signatures")
    firsts = signed.groupBy("key").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
    groups = _groups(documents, firsts.select("first.*"), size, least)
    texts = firsts.select(F.col("key").alias("of_key"), F.col("first.doc_id").alias("text_id"))
    texts = texts.join(groups, F.col("text_id") == F.col("node"), "left").select(
        "of_key", "text_id", F.coalesce("root", "text_id").alias("class_id")
    )
    members = signed.select(F.col("doc_id").alias("of"), "key").join(texts, F.col("key") == F.col("of_key"))
    members = members.groupBy("of").agg(F.min("class_id").alias("class_id"), F.min("text_id").alias("text_id"))
    return (
        documents.select("doc_id")
        .join(members, F.col("doc_id") == F.col("of"), "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("text_id", "doc_id").alias("text_id"))
    )


def one_of_each(documents: DataFrame, **parameters: float) -> DataFrame:
    """`documents` with all their columns, less all but the smallest doc_id of each near-duplicate class."""
    kept = duplicate_classes(documents, **parameters).filter("doc_id = class_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").select(documents.columns)
